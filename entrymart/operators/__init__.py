"""Generic distributed operators that are independent of the immigration data model."""
