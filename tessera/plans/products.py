"""Jobs over the product catalogue and its feed of product changes.

The catalogue (``products``) has one row per product id. The change feed
(``product_updates``) carries full new product states in numbered batches; a
product can change several times per batch and across batches, some rows
have no id, and some rows repeat. Jobs keep the catalogue as a
:class:`~tessera.operators.snapshots.VersionedTable` where versions matter
(history, time travel, restore, retention), and as plain DataFrames
otherwise.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import changes
from tessera.operators.changes import CHANGE_COL, MergeSpec
from tessera.operators.dedup import latest_per_key
from tessera.operators.ordering import with_neighbour
from tessera.operators.snapshots import VersionedTable
from tessera.plans.warehouse import publish_in_own_database
from tessera.session import new_work_dir, saved
from tessera.sources.tables import read_table

PRODUCT_COLUMNS = ["product_id", "product_name", "product_category_name", "product_price", "status"]
KEY = ["product_id"]
UPSERT_ALL = MergeSpec(on=KEY, update="*", insert="*", source_unique=True)


def _products(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "products").select(*PRODUCT_COLUMNS)


def _updates(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "product_updates")


def batch_changes(updates: DataFrame, batch_id: int | None = None) -> DataFrame:
    """The changes of one batch (or all), one row per product id.

    Rows without an id are dropped; per id the latest ``updated_at`` wins, ties
    to the greatest (name, category, price, status) with NULL lowest.
    """
    rows = updates.filter(F.col("product_id").isNotNull())
    if batch_id is not None:
        rows = rows.filter(F.col("batch_id") == batch_id)
    return latest_per_key(rows.select(*PRODUCT_COLUMNS, "updated_at"), KEY, ["updated_at"]).select(
        *PRODUCT_COLUMNS
    )


def staged_batches(updates: DataFrame) -> DataFrame:
    """Winning change per (batch, product id) for every batch at once.

    One aggregation over the whole feed replaces one pass per batch; the
    result is written partitioned by batch so each version reads only its own.
    """
    rows = updates.filter(F.col("product_id").isNotNull()).select("batch_id", *PRODUCT_COLUMNS, "updated_at")
    return latest_per_key(rows, ["batch_id", "product_id"], ["updated_at"])


# --- single-change jobs -----------------------------------------------------

def products_name_search(
    spark: SparkSession, base_dir: str, contains: str = "Drone", prefix: str = "Smart", suffix: str = "9"
) -> DataFrame:
    """Flags for names containing, starting with or ending with literal texts (case-sensitive)."""
    name = F.col("product_name")
    return _products(spark, base_dir).select(
        "product_id",
        "product_name",
        name.contains(F.lit(contains)).alias("has_text"),
        name.startswith(F.lit(prefix)).alias("has_prefix"),
        name.endswith(F.lit(suffix)).alias("has_suffix"),
    )


PRODUCTS_NAME_SEARCH_SQL = """
SELECT product_id, product_name, contains(product_name, 'Drone') AS has_text,
       starts_with(product_name, 'Smart') AS has_prefix, suffix(product_name, '9') AS has_suffix
FROM products
"""


def products_upsert_batch(spark: SparkSession, base_dir: str, batch_id: int = 1) -> DataFrame:
    """Replace matched products with the batch's winning rows, insert new ids."""
    src = saved(batch_changes(_updates(spark, base_dir), batch_id), "product-changes")
    return changes.merge(_products(spark, base_dir), src, UPSERT_ALL).drop(CHANGE_COL)


def product_merge_listed_columns(spark: SparkSession, base_dir: str, batch_id: int = 1) -> DataFrame:
    """Update only name and category of matched rows; insert listed columns for new ones.

    The insert list names name, category and price but not the id, so new rows
    get a NULL id and NULL status.
    """
    src = saved(batch_changes(_updates(spark, base_dir), batch_id), "product-changes")
    spec = MergeSpec(
        on=KEY,
        update={"product_name": "s.product_name", "product_category_name": "s.product_category_name"},
        insert={
            "product_name": "s.product_name",
            "product_category_name": "s.product_category_name",
            "product_price": "s.product_price",
        },
        source_unique=True,
    )
    return changes.merge(_products(spark, base_dir), src, spec).drop(CHANGE_COL)


def product_merge_delete_null_ids(spark: SparkSession, base_dir: str, batch_id: int = 1) -> DataFrame:
    """Delete rows with a NULL id through a merge whose condition names only the target."""
    products = _products(spark, base_dir)
    appended = _updates(spark, base_dir).filter(F.col("batch_id") == batch_id).select(*PRODUCT_COLUMNS)
    target = products.unionByName(appended)
    return changes.merge_delete_target_only(target, products, F.col("product_id").isNull()).drop(CHANGE_COL)


def _fresh_table(spark: SparkSession, label: str) -> VersionedTable:
    return VersionedTable(spark, new_work_dir(spark, label))


def product_merge_new_columns(spark: SparkSession, base_dir: str, batch_id: int = 1) -> DataFrame:
    """Upsert a batch carrying ``status`` into a table without it, widening the table."""
    table = _fresh_table(spark, "product_merge_new_columns")
    table.overwrite(_products(spark, base_dir).drop("status"))
    src = saved(batch_changes(_updates(spark, base_dir), batch_id), "product-changes")
    table.merge(src, MergeSpec(on=KEY, update="*", insert="*", evolve_schema=True, source_unique=True))
    return table.read()


def product_overwrite_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overwrite with a narrower schema as version 1; version 0 keeps five columns."""
    table = _fresh_table(spark, "product_overwrite_snapshot")
    products = _products(spark, base_dir)
    table.overwrite(products)
    table.overwrite(
        products.filter(F.col("product_price").isNotNull()).select("product_id", "product_name", "product_price")
    )
    return table.read()


def product_append_snapshot(spark: SparkSession, base_dir: str, batch_id: int = 1) -> DataFrame:
    """Append a batch's rows as plain rows (no key checks) as version 1."""
    table = _fresh_table(spark, "product_append_snapshot")
    table.overwrite(_products(spark, base_dir))
    table.add(_updates(spark, base_dir).filter(F.col("batch_id") == batch_id).select(*PRODUCT_COLUMNS))
    return table.read()


def products_delete_discontinued(spark: SparkSession, base_dir: str, status: str = "discontinued") -> DataFrame:
    """Delete products whose status equals ``status`` as a new version."""
    table = _fresh_table(spark, "products_delete_discontinued")
    table.overwrite(_products(spark, base_dir))
    table.delete(F.col("status") == status)
    return table.read()


def products_price_update(
    spark: SparkSession, base_dir: str, category: str = "electronics", factor: float = 1.2
) -> DataFrame:
    """Multiply one category's prices by ``factor`` as a new version."""
    table = _fresh_table(spark, "products_price_update")
    table.overwrite(_products(spark, base_dir))
    table.update(F.col("product_category_name") == category, {"product_price": F.col("product_price") * factor})
    return table.read()


def products_merge_delete_matched(spark: SparkSession, base_dir: str, status: str = "discontinued") -> DataFrame:
    """Delete, as a new version, every product that some change reports with ``status``."""
    table = _fresh_table(spark, "products_merge_delete_matched")
    table.overwrite(_products(spark, base_dir))
    reported = saved(_updates(spark, base_dir).filter(F.col("status") == status).select(*KEY).distinct(), "reported")
    table.overwrite(changes.merge_delete_matching(table.read(), reported, KEY), "MERGE")
    return table.read()


# --- the replayed catalogue -------------------------------------------------

CommitClock = Callable[[int | None], dt.datetime]


def replay_catalog(
    spark: SparkSession,
    products: DataFrame,
    updates: DataFrame,
    table_path: str,
    commit_time: CommitClock | None = None,
) -> VersionedTable:
    """Create the versioned catalogue if absent, load it, then apply each batch as a version.

    Version 0 is empty, version 1 is the catalogue, then each batch is an upsert
    of its own, in ascending order. All batches that the table doesn't have yet
    are written together, so more batches don't mean more Spark jobs. Rows
    without an id are quarantined under the table folder. The table's versions
    tell which batches it has: a rerun after a stop goes on at the first one that
    is missing. ``commit_time(batch_id)`` fixes commit times (``None`` for
    versions 0 and 1).
    """
    at = commit_time or (lambda _: None)
    table = VersionedTable(spark, table_path, keys=KEY)
    table.create(products.schema, at=at(None))
    if table.latest_version() == 0:
        table.overwrite(products, "MERGE", {"source": "catalogue"}, at(None))
    updates.filter(F.col("product_id").isNull()).write.mode("overwrite").parquet(f"{table.path}/_quarantine")
    done = table.versions().select(F.col("parameters")["batch_id"].cast("bigint").alias("batch_id"))
    known = updates.select("batch_id").where("batch_id IS NOT NULL").distinct()
    pending = sorted(r.batch_id for r in known.join(done, "batch_id", "left_anti").collect())
    table.add_batches(staged_batches(updates), "batch_id", {b: at(b) for b in pending})
    return table


def _replayed(spark: SparkSession, base_dir: str, label: str, commit_time: CommitClock | None = None) -> VersionedTable:
    return replay_catalog(
        spark, _products(spark, base_dir), _updates(spark, base_dir), new_work_dir(spark, label), commit_time
    )


def product_catalog_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final state of the catalogue after the load and every batch."""
    return _replayed(spark, base_dir, "product_catalog_replay").read()


def version_summary(table: VersionedTable) -> DataFrame:
    """Version, operation, batch and row numbers per version, newest first."""
    batch = F.col("parameters")["batch_id"].cast("bigint").alias("batch_id")
    return table.history().select("version", "operation", batch, "rows_after", "inserted", "updated")


def product_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per version of the replayed catalogue, newest first."""
    return version_summary(_replayed(spark, base_dir, "product_history"))


def product_as_of_version(spark: SparkSession, base_dir: str, batch: int = 24) -> DataFrame:
    """The replayed catalogue as it stood after the last batch not above ``batch``."""
    table = _replayed(spark, base_dir, "product_as_of_version")
    upto = table.versions().where(F.col("parameters")["batch_id"].cast("bigint") <= batch)
    return table.read(upto.agg(F.coalesce(F.max("version"), F.lit(1))).first()[0])


def version_diff(table: VersionedTable, old: int | str = 1, new: int | str | None = None) -> DataFrame:
    """Rows of a table with the products' columns that differ between two versions."""
    before, after = table.read(old).alias("b"), table.read(new).alias("a")
    both = before.join(after, F.col("b.product_id") == F.col("a.product_id"), "full")
    gone, fresh = F.col("a.product_id").isNull(), F.col("b.product_id").isNull()
    differ = [F.when(~F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}")), F.lit(c)) for c in PRODUCT_COLUMNS[1:]]
    changed = F.when(~gone & ~fresh, F.array_compact(F.array(*differ)))
    return both.where(gone | fresh | (F.size(changed) > 0)).select(
        F.coalesce("b.product_id", "a.product_id").alias("product_id"),
        F.when(fresh, "inserted").when(gone, "deleted").otherwise("updated").alias("change"),
        F.array_join(changed, ",").alias("changed_columns"),
        F.col("b.product_price").alias("old_price"),
        F.col("a.product_price").alias("new_price"),
        F.col("b.status").alias("old_status"),
        F.col("a.status").alias("new_status"),
    )


def product_version_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the change feed made of the catalogue: version 1 against the latest."""
    return version_diff(_replayed(spark, base_dir, "product_version_diff"))


def product_restore(spark: SparkSession, base_dir: str, version: int = 1) -> DataFrame:
    """Restore the replayed catalogue to ``version`` by adding a new version."""
    table = _replayed(spark, base_dir, "product_restore")
    table.restore(version)
    return table.read()


def price_history(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Every price each product has had in the replayed catalogue, with the version that set it.

    Follows the replay's versions without replaying them: version 1 loads the
    catalogue, and the k-th distinct batch id (ascending) is version k + 1,
    whose winning row per product sets that product's price. Rows whose price
    equals the product's previous price are dropped. The winners of all
    batches come from one aggregation; the per-product window holds at most
    one row per version.
    """
    from pyspark.sql import Window

    batches = updates.select("batch_id").filter(F.col("batch_id").isNotNull()).distinct()
    numbered = batches.select(
        "batch_id", (F.row_number().over(Window.orderBy("batch_id")) + 1).cast("bigint").alias("version")
    )
    winners = staged_batches(updates).join(numbered, "batch_id").select(
        "product_id", "version", "product_price"
    )
    loaded = products.select("product_id", F.lit(1).cast("bigint").alias("version"), "product_price")
    rows = loaded.unionByName(winners)
    w = Window.partitionBy("product_id").orderBy("version")
    prev = F.lag("product_price").over(w)
    first = F.row_number().over(w) == 1
    return rows.withColumn("_keep", first | ~prev.eqNullSafe(F.col("product_price"))).filter("_keep").drop("_keep")


def product_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product's price changes across the versions of the replayed catalogue."""
    return price_history(_products(spark, base_dir), _updates(spark, base_dir))


def validity_periods(products: DataFrame, updates: DataFrame) -> DataFrame:
    """The states of each product with the time from which and until which each was valid.

    A product's catalogue row is its first state, without a ``valid_from``. Each
    change with an id is the whole state from ``updated_at`` on, in whatever order
    changes arrive. Of changes at the same time, the one of the last batch counts,
    then the greatest. A change that changes nothing starts no period.
    """
    state, start = PRODUCT_COLUMNS[1:], [F.col("valid_from").asc_nulls_first()]
    changes = updates.where(F.col("product_id").isNotNull()).withColumnRenamed("updated_at", "valid_from")
    known = products.select(*PRODUCT_COLUMNS).withColumn("valid_from", F.lit(None).cast("timestamp_ntz"))
    states = known.withColumn("batch_id", F.lit(None).cast("long")).unionByName(
        changes.select(*PRODUCT_COLUMNS, "valid_from", "batch_id")
    )
    states = latest_per_key(states, ["product_id", "valid_from"], ["batch_id"])
    compared = with_neighbour(states, "product_id", start, state, -1, "before")
    begun = compared.where(~F.col("before").eqNullSafe(F.struct(*state))).drop("before")
    ended = with_neighbour(begun, "product_id", start, ["valid_from"], 1, "after")
    return ended.select("product_id", "valid_from", F.col("after.valid_from").alias("valid_to"), *state)


def product_dimension_periods(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Write the products with their validity periods as ``table`` and read it; a second run replaces it.

    A fact matches the row where ``valid_from`` is missing or not after it, and
    ``valid_to`` is missing or after it. Without a name, the table is made in a new database.
    """
    periods = validity_periods(_products(spark, base_dir), _updates(spark, base_dir))
    return publish_in_own_database(periods, "product_periods", table)


RETENTION_EPOCH = dt.datetime(2021, 1, 1)


def batch_commit_time(batch_id: int | None) -> dt.datetime:
    """Fixed commit clock: load at the epoch, batch b at the epoch plus 21*b days."""
    return RETENTION_EPOCH if batch_id is None else RETENTION_EPOCH + dt.timedelta(days=21 * batch_id)


def product_retention(spark: SparkSession, base_dir: str, retention_hours: float = 168.0) -> DataFrame:
    """Which versions stay readable after retention one day past the last commit."""
    table = _replayed(spark, base_dir, "product_retention", commit_time=batch_commit_time)
    last = table.versions().agg(F.max("timestamp")).first()[0]
    kept = table.retain(new_work_dir(spark, "product_retained"), retention_hours, now=last + dt.timedelta(days=1))
    return kept.readable_versions()


# --- SQL statements of the same results, over the input tables ----------------

_WINNER_ORDER = (
    "updated_at DESC, product_name DESC NULLS LAST, product_category_name DESC NULLS LAST, "
    "product_price DESC NULLS LAST, status DESC NULLS LAST"
)
_BATCH1_WINNERS = f"""
src AS (SELECT product_id, product_name, product_category_name, product_price, status
        FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY {_WINNER_ORDER}) AS rn
              FROM product_updates WHERE batch_id = 1 AND product_id IS NOT NULL) WHERE rn = 1)
"""

PRODUCTS_UPSERT_BATCH_SQL = f"""
WITH {_BATCH1_WINNERS}
SELECT * FROM src
UNION ALL SELECT p.* FROM products p ANTI JOIN src ON p.product_id = src.product_id
"""

PRODUCT_MERGE_NEW_COLUMNS_SQL = PRODUCTS_UPSERT_BATCH_SQL.replace(
    "SELECT p.* FROM products p",
    "SELECT p.product_id, p.product_name, p.product_category_name, p.product_price, "
    "CAST(NULL AS VARCHAR) AS status FROM products p",
)

PRODUCT_MERGE_LISTED_COLUMNS_SQL = f"""
WITH {_BATCH1_WINNERS}
SELECT p.product_id, m.product_name, m.product_category_name, p.product_price, p.status
FROM products p JOIN src m ON p.product_id = m.product_id
UNION ALL SELECT p.* FROM products p ANTI JOIN src ON p.product_id = src.product_id
UNION ALL SELECT CAST(NULL AS BIGINT), s.product_name, s.product_category_name, s.product_price,
                 CAST(NULL AS VARCHAR)
FROM src s ANTI JOIN products p ON s.product_id = p.product_id
"""

PRODUCT_MERGE_DELETE_NULL_IDS_SQL = """
SELECT * FROM products WHERE product_id IS NOT NULL
UNION ALL SELECT product_id, product_name, product_category_name, product_price, status
FROM product_updates WHERE batch_id = 1 AND product_id IS NOT NULL
"""

PRODUCT_OVERWRITE_SNAPSHOT_SQL = """
SELECT product_id, product_name, product_price FROM products WHERE product_price IS NOT NULL
"""

PRODUCT_APPEND_SNAPSHOT_SQL = """
SELECT * FROM products
UNION ALL SELECT product_id, product_name, product_category_name, product_price, status
FROM product_updates WHERE batch_id = 1
"""

PRODUCTS_DELETE_DISCONTINUED_SQL = "SELECT * FROM products WHERE status IS DISTINCT FROM 'discontinued'"

PRODUCTS_PRICE_UPDATE_SQL = """
SELECT product_id, product_name, product_category_name,
       CASE WHEN product_category_name = 'electronics' THEN product_price * 1.2 ELSE product_price END
         AS product_price,
       status
FROM products
"""


def _replayed_sql(max_batch: int | None) -> str:
    cond = "" if max_batch is None else f" AND batch_id <= {max_batch}"
    return f"""
WITH w AS (SELECT product_id, product_name, product_category_name, product_price, status
           FROM (SELECT *, row_number() OVER (PARTITION BY product_id
                                              ORDER BY batch_id DESC, {_WINNER_ORDER}) AS rn
                 FROM product_updates WHERE product_id IS NOT NULL{cond}) WHERE rn = 1)
SELECT * FROM w
UNION ALL SELECT p.* FROM products p ANTI JOIN w ON p.product_id = w.product_id
"""


PRODUCT_CATALOG_REPLAY_SQL = _replayed_sql(None)
PRODUCT_AS_OF_VERSION_SQL = _replayed_sql(24)
PRODUCTS_MERGE_DELETE_MATCHED_SQL = """
SELECT * FROM products WHERE product_id NOT IN
  (SELECT product_id FROM product_updates WHERE status = 'discontinued' AND product_id IS NOT NULL)
"""
PRODUCT_VERSION_DIFF_SQL = f"""
WITH a AS ({_replayed_sql(None)})
SELECT coalesce(p.product_id, a.product_id) AS product_id,
       CASE WHEN p.product_id IS NULL THEN 'inserted' ELSE 'updated' END AS change,
       CASE WHEN p.product_id IS NOT NULL THEN concat_ws(',',
         CASE WHEN p.product_name IS DISTINCT FROM a.product_name THEN 'product_name' END,
         CASE WHEN p.product_category_name IS DISTINCT FROM a.product_category_name THEN 'product_category_name' END,
         CASE WHEN p.product_price IS DISTINCT FROM a.product_price THEN 'product_price' END,
         CASE WHEN p.status IS DISTINCT FROM a.status THEN 'status' END) END AS changed_columns,
       p.product_price AS old_price, a.product_price AS new_price, p.status AS old_status, a.status AS new_status
FROM a LEFT JOIN products p ON p.product_id = a.product_id
WHERE p.product_id IS NULL OR p.product_name IS DISTINCT FROM a.product_name
   OR p.product_category_name IS DISTINCT FROM a.product_category_name
   OR p.product_price IS DISTINCT FROM a.product_price OR p.status IS DISTINCT FROM a.status
"""
PRODUCT_RESTORE_SQL = "SELECT * FROM products"

PRODUCT_PRICE_HISTORY_SQL = f"""
WITH numbered AS (SELECT batch_id, CAST(row_number() OVER (ORDER BY batch_id) + 1 AS BIGINT) AS version
                  FROM (SELECT DISTINCT batch_id FROM product_updates WHERE batch_id IS NOT NULL)),
winners AS (SELECT batch_id, product_id, product_price
            FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, product_id ORDER BY {_WINNER_ORDER}) AS rn
                  FROM product_updates WHERE product_id IS NOT NULL) WHERE rn = 1),
rows AS (SELECT product_id, CAST(1 AS BIGINT) AS version, product_price FROM products
         UNION ALL SELECT w.product_id, n.version, w.product_price FROM winners w JOIN numbered n USING (batch_id)),
marked AS (SELECT *, lag(product_price) OVER (PARTITION BY product_id ORDER BY version) AS prev,
                  row_number() OVER (PARTITION BY product_id ORDER BY version) AS k FROM rows)
SELECT product_id, version, product_price FROM marked
WHERE k = 1 OR prev IS DISTINCT FROM product_price
"""

PRODUCT_HISTORY_SQL = """
WITH numbered AS (SELECT batch_id, CAST(row_number() OVER (ORDER BY batch_id) + 1 AS BIGINT) AS version
                  FROM (SELECT DISTINCT batch_id FROM product_updates WHERE batch_id IS NOT NULL)),
touched AS (SELECT DISTINCT batch_id, product_id FROM product_updates WHERE product_id IS NOT NULL),
firsts AS (SELECT product_id, min(batch_id) AS first_batch FROM touched GROUP BY product_id),
per_batch AS (
  SELECT t.batch_id,
         count(*) FILTER (WHERE p.product_id IS NULL AND f.first_batch = t.batch_id) AS inserted,
         count(*) AS touched
  FROM touched t JOIN firsts f ON t.product_id = f.product_id
  LEFT JOIN products p ON t.product_id = p.product_id
  GROUP BY t.batch_id),
base AS (SELECT count(*) AS n FROM products),
batches AS (
  SELECT n.version, n.batch_id, coalesce(b.inserted, 0) AS inserted,
         coalesce(b.touched, 0) - coalesce(b.inserted, 0) AS updated
  FROM numbered n LEFT JOIN per_batch b ON n.batch_id = b.batch_id)
SELECT CAST(0 AS BIGINT) AS version, 'CREATE TABLE' AS operation, CAST(NULL AS BIGINT) AS batch_id,
       CAST(0 AS BIGINT) AS rows_after, CAST(0 AS BIGINT) AS inserted, CAST(0 AS BIGINT) AS updated
UNION ALL SELECT 1, 'MERGE', NULL, n, n, 0 FROM base
UNION ALL SELECT b.version, 'MERGE', b.batch_id,
       CAST(base.n + sum(b.inserted) OVER (ORDER BY b.version) AS BIGINT), b.inserted, b.updated
FROM batches b, base
"""

PRODUCT_DIMENSION_PERIODS_SQL = """
WITH s AS (SELECT product_id, NULL::TIMESTAMP AS valid_from, 0 AS batch_id, product_name, product_category_name,
                  product_price, status FROM products
           UNION ALL SELECT product_id, updated_at, batch_id, product_name, product_category_name, product_price, status
           FROM product_updates WHERE product_id IS NOT NULL),
w AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY product_id, valid_from ORDER BY batch_id DESC,
        product_name DESC NULLS LAST, product_category_name DESC NULLS LAST, product_price DESC NULLS LAST,
        status DESC NULLS LAST) = 1),
c AS (SELECT *, row_number() OVER p = 1
        OR product_name IS DISTINCT FROM lag(product_name) OVER p
        OR product_category_name IS DISTINCT FROM lag(product_category_name) OVER p
        OR product_price IS DISTINCT FROM lag(product_price) OVER p OR status IS DISTINCT FROM lag(status) OVER p AS begun
      FROM w WINDOW p AS (PARTITION BY product_id ORDER BY valid_from NULLS FIRST))
SELECT product_id, valid_from,
       lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST) AS valid_to,
       product_name, product_category_name, product_price, status
FROM c WHERE begun
"""
