"""Jobs over people profiles with list columns (skills, occupations).

All list work uses Spark's higher-order array functions, evaluated inside
generated code per row; only :func:`profiles_skill_explode` changes the row
count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.similar_sets import most_similar
from tessera.sources.tables import read_table


def _profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "profiles")


def profiles_fill_nulls(spark: SparkSession, base_dir: str, fill: str = "unknown") -> DataFrame:
    """NULL text becomes ``fill``; numbers and lists are left alone."""
    return _profiles(spark, base_dir).na.fill(fill)


PROFILES_FILL_NULLS_SQL = """
SELECT profile_id, coalesce(name, 'unknown') AS name, skills, occupations,
       coalesce(home_state, 'unknown') AS home_state, coalesce(current_state, 'unknown') AS current_state,
       coalesce(sex, 'unknown') AS sex
FROM profiles
"""


def profiles_drop_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles with no NULL column (an empty list is not NULL)."""
    return _profiles(spark, base_dir).na.drop(how="any")


PROFILES_DROP_NULLS_SQL = """
SELECT * FROM profiles WHERE profile_id IS NOT NULL AND name IS NOT NULL AND skills IS NOT NULL
  AND occupations IS NOT NULL AND home_state IS NOT NULL AND current_state IS NOT NULL AND sex IS NOT NULL
"""


def profiles_replace_values(
    spark: SparkSession, base_dir: str, mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Whole-value replacement in the sex column ({'f': 'F'} by default)."""
    return _profiles(spark, base_dir).na.replace(dict(mapping or {"f": "F"}), subset=["sex"])


PROFILES_REPLACE_VALUES_SQL = """
SELECT profile_id, name, skills, occupations, home_state, current_state,
       CASE WHEN sex = 'f' THEN 'F' ELSE sex END AS sex
FROM profiles
"""


def profiles_skill_explode(spark: SparkSession, base_dir: str) -> DataFrame:
    return _profiles(spark, base_dir).select("profile_id", F.explode("skills").alias("skill"))


PROFILES_SKILL_EXPLODE_SQL = "SELECT profile_id, unnest(skills) AS skill FROM profiles"


def profiles_skill_search(
    spark: SparkSession, base_dir: str, skill: str = "python", any_of: Sequence[str] = ("sql", "spark")
) -> DataFrame:
    """Whether a profile lists ``skill``, and whether it shares any of ``any_of``."""
    wanted = F.array(*[F.lit(s) for s in any_of])
    return _profiles(spark, base_dir).select(
        "profile_id",
        F.array_contains("skills", skill).alias("has_skill"),
        F.arrays_overlap("skills", wanted).alias("shares_any"),
    )


PROFILES_SKILL_SEARCH_SQL = """
SELECT profile_id,
  CASE WHEN skills IS NULL THEN NULL WHEN list_contains(skills, 'python') THEN true
       WHEN list_count(skills) < len(skills) THEN NULL ELSE false END AS has_skill,
  CASE WHEN skills IS NULL THEN NULL WHEN list_has_any(skills, ['sql', 'spark']) THEN true
       WHEN list_count(skills) < len(skills) THEN NULL ELSE false END AS shares_any
FROM profiles
"""


def profiles_state_array(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-state list, skills and occupations flattened into one list, and its size."""
    items = F.flatten(F.array("skills", "occupations"))
    return _profiles(spark, base_dir).select(
        "profile_id",
        F.array("home_state", "current_state").alias("states"),
        items.alias("all_items"),
        F.when(items.isNotNull(), F.size(items)).alias("item_count"),
    )


PROFILES_STATE_ARRAY_SQL = """
SELECT profile_id, [home_state, current_state] AS states,
  CASE WHEN skills IS NULL OR occupations IS NULL THEN NULL ELSE list_concat(skills, occupations) END AS all_items,
  CASE WHEN skills IS NULL OR occupations IS NULL THEN NULL
       ELSE CAST(len(skills) + len(occupations) AS INTEGER) END AS item_count
FROM profiles
"""


def profiles_skill_order(spark: SparkSession, base_dir: str) -> DataFrame:
    s = F.col("skills")
    return _profiles(spark, base_dir).select(
        "profile_id",
        F.sort_array(s, asc=True).alias("skills_asc"),
        F.sort_array(s, asc=False).alias("skills_desc"),
        F.reverse(s).alias("skills_reversed"),
        F.array_max(s).alias("max_skill"),
        F.array_min(s).alias("min_skill"),
    )


PROFILES_SKILL_ORDER_SQL = """
SELECT profile_id, list_sort(skills, 'ASC', 'NULLS FIRST') AS skills_asc,
  list_sort(skills, 'DESC', 'NULLS LAST') AS skills_desc, list_reverse(skills) AS skills_reversed,
  list_max(skills) AS max_skill, list_min(skills) AS min_skill
FROM profiles
"""


def profiles_skill_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    s, o = F.col("skills"), F.col("occupations")
    return _profiles(spark, base_dir).select(
        "profile_id",
        F.array_distinct(s).alias("skills_distinct"),
        F.array_union(s, o).alias("all_distinct"),
        F.array_except(s, o).alias("skills_only"),
        F.array_intersect(s, o).alias("common"),
    )


def profiles_skill_text(spark: SparkSession, base_dir: str, remove: str = "sql") -> DataFrame:
    return _profiles(spark, base_dir).select(
        "profile_id",
        F.array_remove("skills", remove).alias("skills_removed"),
        F.array_join("skills", ", ").alias("skills_text"),
    )


PROFILES_SKILL_SETS_SQL = """
WITH p AS (SELECT profile_id, skills AS s, occupations AS o,
                  list_filter(skills, lambda x, i: list_position(skills, x) = i) AS sd FROM profiles)
SELECT profile_id, sd AS skills_distinct,
  CASE WHEN s IS NULL OR o IS NULL THEN NULL
       ELSE list_filter(list_concat(s, o), lambda x, i: list_position(list_concat(s, o), x) = i) END AS all_distinct,
  CASE WHEN s IS NULL OR o IS NULL THEN NULL ELSE list_filter(sd, lambda x: list_position(o, x) IS NULL) END
    AS skills_only,
  CASE WHEN s IS NULL OR o IS NULL THEN NULL ELSE list_filter(sd, lambda x: list_position(o, x) IS NOT NULL) END
    AS common
FROM p
"""


PROFILES_SKILL_TEXT_SQL = """
SELECT profile_id, list_filter(skills, lambda x: x IS DISTINCT FROM 'sql') AS skills_removed,
  array_to_string(skills, ', ') AS skills_text
FROM profiles
"""


def profiles_name_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    parts = F.split(F.col("name"), ",", -1)
    return _profiles(spark, base_dir).select(
        "profile_id",
        parts.alias("name_parts"),
        F.size(parts).alias("part_count"),
        F.get(parts, 0).alias("first_part"),
        F.get(parts, 2).alias("third_part"),
    )


PROFILES_NAME_TOKENS_SQL = """
SELECT profile_id, string_split(name, ',') AS name_parts, CAST(len(string_split(name, ',')) AS INTEGER) AS part_count,
  string_split(name, ',')[1] AS first_part, string_split(name, ',')[3] AS third_part
FROM profiles
"""


def profiles_most_similar(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` people whose skills are most like each person's; case, spaces, order and repeats don't matter."""
    skills = F.array_distinct(F.transform("skills", lambda s: F.lower(F.trim(s))))
    people = _profiles(spark, base_dir).select(F.col("profile_id").alias("id"), F.filter(skills, lambda s: s != "").alias("items"))
    return most_similar(people, k).select(
        F.col("id").alias("profile_id"), "rank", "similar_id", F.col("shared").alias("shared_skills"), "similarity"
    )


PROFILES_MOST_SIMILAR_SQL = """
WITH s AS (SELECT DISTINCT profile_id, lower(trim(s)) AS s FROM (SELECT profile_id, unnest(skills) AS s FROM profiles)
           WHERE trim(s) <> ''),
n AS (SELECT profile_id, count(*) AS n FROM s GROUP BY 1),
p AS (SELECT a.profile_id, b.profile_id AS similar_id, count(*) AS shared
      FROM s a JOIN s b ON a.s = b.s AND a.profile_id <> b.profile_id GROUP BY 1, 2),
r AS (SELECT p.profile_id, similar_id, shared, shared / (x.n + y.n - shared) AS similarity
      FROM p JOIN n x ON x.profile_id = p.profile_id JOIN n y ON y.profile_id = similar_id)
SELECT profile_id, CAST(row_number() OVER (PARTITION BY profile_id ORDER BY similarity DESC, similar_id) AS INTEGER) AS rank,
       similar_id, CAST(shared AS INTEGER) AS shared_skills, similarity
FROM r QUALIFY rank <= 5
"""
