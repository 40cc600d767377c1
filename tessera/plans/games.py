"""Reports over the games table: one row per game release.

The table has no key (a title ships on several systems and by several
companies), so every report counts repeated rows and keeps NULL company as
its own group. Report builders take the fact DataFrame and column names, so
they run on any table of the same shape.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.reshape import melt, melt_stack
from tessera.sources.tables import read_table


def _games(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "games")


# --- report builders -------------------------------------------------------

def count_per_group(df: DataFrame, key: str, name: str = "count") -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def profit(revenue: str = "revenue", cost: str = "production_cost"):
    return F.col(revenue) - F.col(cost)


def revenue_per_group(df: DataFrame, key: str, revenue: str = "revenue", name: str = "total") -> DataFrame:
    return df.groupBy(key).agg(F.sum(revenue).alias(name))


# --- jobs ------------------------------------------------------------------

def games_count_by_company(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per company, NULL company included."""
    return count_per_group(_games(spark, base_dir), "company", "qtd")


GAMES_COUNT_BY_COMPANY_SQL = """
SELECT company, count(*) AS qtd FROM games GROUP BY company
"""


def games_revenue_by_company(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report 1: total revenue of each company."""
    return revenue_per_group(_games(spark, base_dir), "company", name="receita_total")


GAMES_REVENUE_BY_COMPANY_SQL = """
SELECT company, sum(revenue) AS receita_total FROM games GROUP BY company
"""


def games_yearly_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report 2: rows, mean cost and mean revenue per production year, by year."""
    return (
        _games(spark, base_dir)
        .groupBy("production_year")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.avg("production_cost").alias("avg_cost"),
            F.avg("revenue").alias("avg_revenue"),
        )
        .orderBy("production_year")
    )


GAMES_YEARLY_STATS_SQL = """
SELECT production_year, count(*) AS count, avg(production_cost) AS avg_cost,
       avg(revenue) AS avg_revenue
FROM games GROUP BY production_year ORDER BY production_year
"""


def games_profitable_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report 3: profitable rows (revenue above cost) per type."""
    return (
        _games(spark, base_dir)
        .filter(F.col("revenue") > F.col("production_cost"))
        .groupBy("type")
        .agg(F.count(F.lit(1)).alias("number_of_games"))
    )


GAMES_PROFITABLE_BY_TYPE_SQL = """
SELECT type, count(*) AS number_of_games FROM games
WHERE revenue > production_cost GROUP BY type
"""


def games_segment_revenue(
    spark: SparkSession,
    base_dir: str,
    after_year: int = 2004,
    systems: Sequence[str] = ("PS2", "PS3"),
) -> DataFrame:
    """Report 4: revenue per type for games after a year on listed systems."""
    return (
        _games(spark, base_dir)
        .filter((F.col("production_year") > after_year) & F.col("system").isin(list(systems)))
        .groupBy("type")
        .agg(F.sum("revenue").alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("type").asc())
    )


GAMES_SEGMENT_REVENUE_SQL = """
SELECT type, sum(revenue) AS total_revenue FROM games
WHERE production_year > 2004 AND system IN ('PS2', 'PS3')
GROUP BY type ORDER BY total_revenue DESC NULLS LAST, type
"""


def games_gross_profit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report 5: sum of revenue minus cost per company, largest first."""
    return (
        _games(spark, base_dir)
        .groupBy("company")
        .agg(F.sum(profit()).alias("gross_profit_sum"))
        .orderBy(F.col("gross_profit_sum").desc_nulls_last(), F.col("company").asc_nulls_first())
    )


GAMES_GROSS_PROFIT_SQL = """
SELECT company, sum(revenue - production_cost) AS gross_profit_sum FROM games
GROUP BY company ORDER BY gross_profit_sum DESC NULLS LAST, company NULLS FIRST
"""


def games_yearly_profit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report 6: gross profit per company and year, by company then year."""
    return (
        _games(spark, base_dir)
        .groupBy("company", "production_year")
        .agg(F.sum(profit()).alias("gross_profit_sum"))
        .orderBy(F.col("company").asc_nulls_first(), F.col("production_year").asc())
    )


GAMES_YEARLY_PROFIT_SQL = """
SELECT company, production_year, sum(revenue - production_cost) AS gross_profit_sum
FROM games GROUP BY company, production_year
ORDER BY company NULLS FIRST, production_year
"""


def games_busy_companies(spark: SparkSession, base_dir: str, min_games: int = 1) -> DataFrame:
    """Report 8: companies with more than ``min_games`` rows, with mean cost."""
    return (
        _games(spark, base_dir)
        .groupBy("company")
        .agg(F.count(F.lit(1)).alias("number_of_games"), F.avg("production_cost").alias("avg_cost"))
        .filter(F.col("number_of_games") > min_games)
    )


GAMES_BUSY_COMPANIES_SQL = """
SELECT company, count(*) AS number_of_games, avg(production_cost) AS avg_cost
FROM games GROUP BY company HAVING count(*) > 1
"""


def games_top_performers(
    spark: SparkSession,
    base_dir: str,
    first_year: int = 2000,
    last_year: int = 2009,
    min_rating: int = 6,
    revenue_threshold: int = 4_000_000,
) -> DataFrame:
    """Report 9: companies whose good games of a decade earned above a threshold.

    A good game is profitable, rated above ``min_rating`` and made within the
    years; NULL rating or revenue is not good.
    """
    return (
        _games(spark, base_dir)
        .filter(
            F.col("production_year").between(first_year, last_year)
            & (F.col("rating") > min_rating)
            & (profit() > 0)
        )
        .groupBy("company")
        .agg(F.count(F.lit(1)).alias("number_of_games"), F.sum("revenue").alias("revenue_sum"))
        .filter(F.col("revenue_sum") > revenue_threshold)
    )


GAMES_TOP_PERFORMERS_SQL = """
SELECT company, count(*) AS number_of_games, sum(revenue) AS revenue_sum FROM games
WHERE production_year BETWEEN 2000 AND 2009 AND rating > 6 AND revenue - production_cost > 0
GROUP BY company HAVING sum(revenue) > 4000000
"""


def games_type_pivot_discovered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per production year, one column per type value in the data.

    The column set is discovered by Spark's pivot (one extra distinct job over
    the type column); an absent (year, type) cell is NULL.
    """
    return _games(spark, base_dir).groupBy("production_year").pivot("type").sum("revenue")


def games_type_pivot_listed(
    spark: SparkSession, base_dir: str, types: Sequence[str] = ("action adventure", "rhythm", "shooter", "strategy")
) -> DataFrame:
    """Revenue per production year for caller-listed type values, in that order."""
    return _games(spark, base_dir).groupBy("production_year").pivot("type", list(types)).sum("revenue")


GAMES_TYPE_PIVOT_LISTED_SQL = """
SELECT production_year,
       sum(revenue) FILTER (WHERE type = 'action adventure') AS "action adventure",
       sum(revenue) FILTER (WHERE type = 'rhythm') AS "rhythm",
       sum(revenue) FILTER (WHERE type = 'shooter') AS "shooter",
       sum(revenue) FILTER (WHERE type = 'strategy') AS "strategy"
FROM games GROUP BY production_year
"""


def games_measures_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost and revenue of each game as two long rows, NULL cells kept."""
    return melt(
        _games(spark, base_dir),
        ids=["title", "company", "system", "production_year"],
        values=["production_cost", "revenue"],
        name_col="measure",
        value_col="amount",
    )


GAMES_MEASURES_LONG_SQL = """
SELECT title, company, system, production_year, 'production_cost' AS measure, production_cost AS amount FROM games
UNION ALL
SELECT title, company, system, production_year, 'revenue' AS measure, revenue AS amount FROM games
"""


def games_measures_stack(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same long form as :func:`games_measures_long`, through the SQL ``stack`` generator."""
    return melt_stack(
        _games(spark, base_dir),
        ids=["title", "company", "system", "production_year"],
        values=["production_cost", "revenue"],
        name_col="measure",
        value_col="amount",
    )


GAMES_MEASURES_STACK_SQL = GAMES_MEASURES_LONG_SQL


def games_title_prefix(spark: SparkSession, base_dir: str) -> DataFrame:
    """First four characters and length of each distinct title."""
    return (
        _games(spark, base_dir)
        .select("title")
        .distinct()
        .select(
            "title",
            F.substring("title", 1, 4).alias("title_prefix"),
            F.length("title").alias("title_length"),
        )
    )


GAMES_TITLE_PREFIX_SQL = """
SELECT title, substring(title, 1, 4) AS title_prefix, CAST(length(title) AS INTEGER) AS title_length
FROM (SELECT DISTINCT title FROM games)
"""
