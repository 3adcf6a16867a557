"""Preparation of the raw exports: repaired locations and one customer row per subscriber.

Every step is a narrow transformation except ``dedupe_customers``, which is one aggregation keyed by subscriber. It
keeps the winning row with a ``min`` over a struct instead of a window: the aggregation combines map-side, so a
subscriber who appears on a third of all rows still moves only one candidate row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.sources.schemas import COORDINATE

LOCATION_COLUMNS = ["geo_postal_code", "geo_lat", "geo_lon", "geolocation_city", "geo_country"]
CUSTOMER_COLUMNS = [
    "customer_trx_id", "subscriber_id", "subscribe_date", "first_order_date", "customer_postal_code",
    "customer_city", "customer_country", "customer_country_code", "age", "gender",
]


def fix_decimal_commas(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace every comma by a point in the given text columns; NULL stays NULL."""
    return df.withColumns({c: F.translate(F.col(c), ",", ".") for c in cols})


def cast_numeric(df: DataFrame, cols: list[str], dtype=COORDINATE) -> DataFrame:
    """Read the given text columns as exact numbers; a value that is not a number fails the job, whatever the
    session's ANSI setting. NULL stays NULL."""
    def parse(c: str):
        parsed = F.col(c).try_cast(dtype)
        bad = F.col(c).isNotNull() & parsed.isNull()
        return F.when(bad, F.raise_error(F.concat(F.lit(f"{c} is not a number: "), F.col(c)))).otherwise(parsed)

    return df.withColumns({c: parse(c) for c in cols})


def drop_empty_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows whose given columns are all NULL; a row with any value, even empty text, stays."""
    return df.na.drop(how="all", subset=cols)


def clean_geolocations(geolocations: DataFrame) -> DataFrame:
    """Repaired location list: decimal commas to points, coordinates as ``decimal(23,20)``, all-NULL rows removed.

    Repeated rows stay and text columns are copied as stored. A coordinate that is still not a number afterwards
    fails the job rather than turning into NULL.
    """
    coords = ["geo_lat", "geo_lon"]
    kept = drop_empty_rows(geolocations.select(*LOCATION_COLUMNS), LOCATION_COLUMNS)
    return cast_numeric(fix_decimal_commas(kept, coords), coords).select(*LOCATION_COLUMNS)


def _plain(city: str) -> Column:
    """The city in lower case, without white space at its ends."""
    return F.lower(F.regexp_replace(city, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", ""))


def repair_customer_cities(customers: DataFrame, geolocations: DataFrame) -> DataFrame:
    """``customers`` with cities written as in the location list, so that both match again.

    A city that the list has for the customer's postal code stays. Otherwise it takes the spelling of the only listed
    city there that differs in letter case or outer white space alone; with none or several such cities it stays too.
    Every row stays, and repairing the output again changes nothing.
    """
    listed = (geolocations.where("geo_postal_code is not null and geolocation_city is not null")
              .groupBy(F.col("geo_postal_code").alias("_code"), _plain("geolocation_city").alias("_plain"))
              .agg(F.collect_set("geolocation_city").alias("_cities")))
    matched = customers.join(listed, (F.col("customer_postal_code") == F.col("_code"))
                             & (_plain("customer_city") == F.col("_plain")), "left")
    misspelt = (F.size("_cities") == 1) & ~F.array_contains("_cities", F.col("customer_city"))
    city = F.when(misspelt, F.get("_cities", F.lit(0))).otherwise(F.col("customer_city"))
    return matched.select(*(city.alias(c) if c == "customer_city" else F.col(c) for c in CUSTOMER_COLUMNS))


def dedupe_customers(customers: DataFrame) -> DataFrame:
    """The clean customer table: one row per subscriber that has a transaction.

    Rows without ``customer_trx_id`` are dropped. Of the rest, each subscriber keeps the row with the earliest
    ``subscribe_date`` (NULL dates after all others), then the smallest ``customer_trx_id``; any remaining tie is
    settled by the other columns so the result never depends on row order. Repeated rows are one candidate. The
    output is its own fixed point: deduplicating it again returns it unchanged.
    """
    rest = [c for c in CUSTOMER_COLUMNS if c not in ("subscriber_id", "subscribe_date", "customer_trx_id")]
    candidate = F.struct(
        F.col("subscribe_date").isNull().alias("_no_date"),
        F.col("subscribe_date"),
        F.col("customer_trx_id"),
        *[F.col(c) for c in rest],
    )
    best = (customers.where(F.col("customer_trx_id").isNotNull())
            .groupBy("subscriber_id")
            .agg(F.min(candidate).alias("_best")))
    return best.select(*[F.col("subscriber_id") if c == "subscriber_id" else F.col(f"_best.{c}").alias(c)
                         for c in CUSTOMER_COLUMNS])


def duplicate_subscribers(customers: DataFrame) -> DataFrame:
    """Subscriber ids carried by more than one raw customer row, with the number of rows (NULL ids form one group)."""
    from marketlens.operators.integrity import duplicate_keys

    return duplicate_keys(customers, ["subscriber_id"])


# The steps above stated in plain SQL (DuckDB dialect, raw tables registered under their stored names).

DEDUPE_CUSTOMERS_SQL = """
SELECT customer_trx_id, subscriber_id, subscribe_date, first_order_date, customer_postal_code, customer_city,
       customer_country, customer_country_code, age, gender
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY subscriber_id
        ORDER BY subscribe_date ASC NULLS LAST, customer_trx_id ASC, first_order_date ASC NULLS FIRST,
                 customer_postal_code ASC NULLS FIRST, customer_city ASC NULLS FIRST,
                 customer_country ASC NULLS FIRST, customer_country_code ASC NULLS FIRST, age ASC NULLS FIRST,
                 gender ASC NULLS FIRST) AS keep
    FROM customer_list
    WHERE customer_trx_id IS NOT NULL
) ranked
WHERE keep = 1
"""

CLEAN_GEOLOCATIONS_SQL = """
SELECT geo_postal_code,
       CAST(replace(geo_lat, ',', '.') AS DECIMAL(23,20)) AS geo_lat,
       CAST(replace(geo_lon, ',', '.') AS DECIMAL(23,20)) AS geo_lon,
       geolocation_city, geo_country
FROM geolocations
WHERE geo_postal_code IS NOT NULL OR geo_lat IS NOT NULL OR geo_lon IS NOT NULL
   OR geolocation_city IS NOT NULL OR geo_country IS NOT NULL
"""

DUPLICATE_SUBSCRIBERS_SQL = """
SELECT subscriber_id, count(*) AS count
FROM customer_list
GROUP BY subscriber_id
HAVING count(*) > 1
"""

REPAIR_CUSTOMER_CITIES_SQL = r"""
WITH listed AS (
    SELECT DISTINCT geo_postal_code AS code, geolocation_city AS city,
           lower(regexp_replace(geolocation_city, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')) AS plain
    FROM geolocations WHERE geolocation_city IS NOT NULL),
numbered AS (
    SELECT row_number() OVER () AS n, *,
           lower(regexp_replace(customer_city, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')) AS plain
    FROM customer_list),
matches AS (
    SELECT c.n, count(*) AS cities, bool_or(l.city = c.customer_city) AS listed, min(l.city) AS city
    FROM numbered c JOIN listed l ON l.code = c.customer_postal_code AND l.plain = c.plain GROUP BY c.n)
SELECT customer_trx_id, subscriber_id, subscribe_date, first_order_date, customer_postal_code,
       CASE WHEN m.cities = 1 AND NOT m.listed THEN m.city ELSE customer_city END AS customer_city,
       customer_country, customer_country_code, age, gender
FROM numbered c LEFT JOIN matches m ON m.n = c.n
"""
