"""Length-of-stay, visitor presence and overstay reports."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    desc,
    expr,
    lag,
    least,
    lit,
    nullifzero,
    percentile_approx,
    product,
)

from entrymart.functions.dates import date_from_mmddyyyy
from entrymart.functions.numbers import ratio
from entrymart.operators.per_key import apply_per_key

# A valid stay has an arrival date, and its departure date is null or on or after that date.
_VALID_DATE_ORDER = "arrival_date <= nvl(departure_date, arrival_date)"


def filter_completed_stays(fact: DataFrame) -> DataFrame:
    """Return the fact rows that depart on or after their arrival, adding the length of stay as ``stay_days``."""
    stays = fact.filter("departure_date >= arrival_date")
    return stays.withColumn("stay_days", datediff("departure_date", "arrival_date"))


def stay_lengths(fact: DataFrame) -> DataFrame:
    """Compute the mean, median, 90th percentile and maximum length of stay per visa category and travel mode.

    The quantiles are exact. They come from a histogram of stay lengths, which avoids sorting individual stays.
    """
    group_cols = ["visa_type_code", "travel_mode_code"]
    window = Window.partitionBy(*group_cols)
    histogram = filter_completed_stays(fact).groupBy(*group_cols, "stay_days").count()
    cumulative_counts = histogram.withColumns(
        {
            "so_far": F.sum("count").over(window.orderBy("stay_days")),
            "stays": F.sum("count").over(window),
        }
    )
    return cumulative_counts.groupBy(*group_cols, "stays").agg(
        expr("sum(double(stay_days) * count) / stays AS mean_days"),
        expr("min(stay_days) FILTER (WHERE so_far * 2 >= stays) AS median_days"),
        expr("min(stay_days) FILTER (WHERE so_far * 10 >= stays * 9) AS p90_days"),
        F.max("stay_days").alias("max_days"),
    )


def estimate_stay_quantiles(fact: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the p50, p90 and p99 length of stay per origin country using mergeable sketches."""
    quantiles = percentile_approx(
        "stay_days", [0.5, 0.9, 0.99], int(1 / rank_error)
    ).alias("days")
    country_stats = (
        filter_completed_stays(fact)
        .groupBy("origin_country_code")
        .agg(count("*").alias("stays"), quantiles)
    )
    return country_stats.selectExpr(
        "origin_country_code",
        "stays",
        "days[0] AS p50_days",
        "days[1] AS p90_days",
        "days[2] AS p99_days",
    )


def stay_survival(fact: DataFrame, report_date: date) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve for length of stay per visa category.

    Completed stays alone underrepresent long stays, which tend to still be open. A stay that has not
    ended before ``report_date`` is right-censored: ``at_risk`` through the day before, then ``still_open``.

    Rows are deduplicated to one stay per visit using the earliest arrival, latest departure and lowest
    visa code, so the departure is null only if no version has one. Rows with a null ``cicid`` are
    dropped, since a later record could never close them.
    """
    grouped_by_visit = fact.filter("cicid IS NOT NULL").groupBy("cicid")
    visits = grouped_by_visit.agg(
        F.min("visa_type_code").alias("visa_type_code"),
        F.min("arrival_date").alias("arrival_date"),
        F.max("departure_date").alias("departure_date"),
    )
    cutoff_date = date_sub(lit(report_date), 1)
    has_departed = col("departure_date") <= cutoff_date
    observed_stays = visits.filter(
        (col("arrival_date") <= cutoff_date) & expr(_VALID_DATE_ORDER)
    )
    histogram = observed_stays.groupBy(
        "visa_type_code",
        datediff(least("departure_date", cutoff_date), "arrival_date").alias(
            "stay_days"
        ),
    ).agg(count("*").alias("stays"), count_if(has_departed).alias("departed"))

    visa_window = Window.partitionBy("visa_type_code")
    at_risk = F.sum("stays").over(visa_window.orderBy(desc("stay_days")))
    survival_prob = product(1 - col("departed") / col("at_risk")).over(
        visa_window.orderBy("stay_days")
    )
    return histogram.withColumn("at_risk", at_risk).select(
        "visa_type_code",
        "stay_days",
        "at_risk",
        "departed",
        expr("stays - departed AS still_open"),
        survival_prob.alias("share_remaining"),
    )


def visitors_present(fact: DataFrame) -> DataFrame:
    """Count arrivals, departures and visitors present per state on each day with an arrival or departure.

    Each stay expands to two events rather than one row per day. A stay with no departure remains open.
    """
    events = fact.filter(_VALID_DATE_ORDER).selectExpr(
        "us_state_code",
        "stack(2, arrival_date, true, departure_date, false) AS (on_date, begins)",
    )
    daily_counts = (
        events.filter("on_date IS NOT NULL")
        .groupBy("us_state_code", "on_date")
        .agg(
            count_if("begins").alias("arrived"),
            count_if(~col("begins")).alias("departed"),
        )
    )
    cumulative_window = Window.partitionBy("us_state_code").orderBy("on_date")
    return daily_counts.withColumn(
        "present", F.sum(col("arrived") - col("departed")).over(cumulative_window)
    )


def overstay_rates(fact: DataFrame, report_date: date) -> DataFrame:
    """Compute overstay counts and rates per origin country and visa category for stays with a departure deadline.

    ``unresolved`` counts stays with no departure and a deadline before ``report_date``.
    """
    deadline = col("allowed_until")
    departure = col("departure_date")
    with_deadline = fact.withColumn(
        "allowed_until", date_from_mmddyyyy(col("entry_date"))
    )
    counts = with_deadline.groupBy("origin_country_code", "visa_type_code").agg(
        count(deadline).alias("admitted"),
        count_if(deadline.isNotNull() & departure.isNotNull()).alias("departed"),
        count_if(departure > deadline).alias("left_late"),
        count_if(departure.isNull() & (deadline < report_date)).alias("unresolved"),
    )
    return counts.filter("admitted > 0").withColumn(
        "late_rate", ratio(col("left_late"), col("departed"))
    )


def repeat_entries(fact: DataFrame) -> DataFrame:
    """Return the entry count, gaps between entries and port count for admission numbers seen on multiple days."""
    crossings = fact.filter("admission_number > 0 AND arrival_date IS NOT NULL")
    return apply_per_key(
        crossings.select("admission_number", "arrival_date", "port_code"),
        "admission_number",
        _entry_gaps,
    )


def _entry_gaps(crossings: DataFrame) -> DataFrame:
    """Aggregate entry gaps per admission number, deduplicating by day and port first to bound hot-key windows."""
    crossings = crossings.distinct()
    previous_arrival = lag("arrival_date").over(
        Window.partitionBy("admission_number").orderBy("arrival_date")
    )
    return (
        crossings.withColumn(
            "gap", nullifzero(datediff("arrival_date", previous_arrival))
        )
        .groupBy("admission_number")
        .agg(
            (count("gap") + 1).alias("entries"),
            F.min("arrival_date").alias("first_entry"),
            F.max("arrival_date").alias("last_entry"),
            F.min("gap").alias("shortest_gap"),
            F.max("gap").alias("longest_gap"),
            count_distinct("port_code").alias("ports"),
        )
        .filter("entries > 1")
    )
