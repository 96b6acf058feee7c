-- uses: cleaned_records
SELECT * FROM cleaned_records
EXCEPT
SELECT * FROM cleaned_records WHERE COLUMNS(*) IS NULL
