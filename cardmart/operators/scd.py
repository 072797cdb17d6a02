"""Type 2 slowly changing dimensions, applied to many export days at once.

The rule, per batch row in ascending day order:

* a natural key with no current version opens one;
* a current version whose tracked columns differ from the row - plain
  inequality, so a null on either side is no change - is closed
  (``EndDate`` = the day, ``IsCurrent`` false) and a new version opened;
  With ``nulls_count`` a value against a null is a change as well;
* otherwise nothing happens, even if untracked columns differ; keys absent
  from a batch stay current.

An opened version copies the batch row with ``StartDate`` = the day.

Applying days one at a time would take one Spark job per day. Instead the
whole sequence is decided in one pass: each key's current version and its
batch rows (at most one per batch day, since each day's batch is
de-duplicated first) are collected by natural key, sorted by day and folded
with Spark's ``aggregate`` higher-order function. The fold is stateful -
whether a row opens a version depends on the last *opened* version, not on
the previous row, because nulls never count as a change - which no fixed
window expression can express. The fold carries the rows themselves, so it
emits the closed current version and the chain of opened versions (each
ending where the next begins) directly: one shuffle by natural key. Each
key's sequence is bounded by the number of days replayed, whatever the data
volume. New versions then get dense surrogate keys above the existing maximum.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardmart.operators.keys import assign_dense_keys, max_key_value

VALIDITY = ["StartDate", "EndDate", "IsCurrent"]


@dataclass(frozen=True)
class Scd2Spec:
    """How one dimension is versioned."""

    natural_key: str
    surrogate_key: str
    tracked: tuple[str, ...]
    attributes: tuple[str, ...]
    #: Whether a tracked value that appears or disappears counts as a change.
    nulls_count: bool = False

    @property
    def columns(self) -> list[str]:
        return [self.surrogate_key, self.natural_key, *self.attributes, *VALIDITY]


def empty_dimension(spark, spec: Scd2Spec, attribute_schema: T.StructType) -> DataFrame:
    """A dimension with no rows and the spec's typed columns."""
    types = {f.name: f.dataType for f in attribute_schema.fields}
    types.update({spec.surrogate_key: T.LongType(), "StartDate": T.DateType(), "EndDate": T.DateType(),
                  "IsCurrent": T.BooleanType()})
    return spark.range(0).select(*[F.lit(None).cast(types[c]).alias(c) for c in spec.columns])


def _fold_step(n_tracked: int, nulls_count: bool):
    """One step of the per-key fold over (current version, batch rows by day).

    The state keeps the tracked values of the version that is current at
    that point, the existing current version's row, and the rows that open a
    new version.
    """

    def step(acc, x):
        differs = F.lit(False)
        for i in range(n_tracked):
            new, cur = x[f"_t{i}"], acc[f"c{i}"]
            differs = differs | (~new.eqNullSafe(cur) if nulls_count else new.isNotNull() & cur.isNotNull() & (new != cur))
        opens = ~x["_existing"] & (~acc["started"] | differs)
        take = x["_existing"] | opens
        return F.struct(
            *[F.when(take, x[f"_t{i}"]).otherwise(acc[f"c{i}"]).alias(f"c{i}") for i in range(n_tracked)],
            (acc["started"] | take).alias("started"),
            F.when(x["_existing"], x["_row"]).otherwise(acc["existing"]).alias("existing"),
            F.when(opens, F.array_append(acc["opened"], x["_row"])).otherwise(acc["opened"]).alias("opened"),
        )

    return step


def apply_to_current(current: DataFrame, batches: DataFrame, spec: Scd2Spec, day_col: str) -> DataFrame:
    """Current versions after the batches: closed where changed, plus the newly opened versions.

    One shuffle by natural key: each key's current version and batch rows are
    collected (at most one row per batch day), sorted by day and folded.
    New versions carry a null surrogate key.
    """
    n = len(spec.tracked)
    nk = spec.natural_key
    row_cols = [spec.surrogate_key, nk, *spec.attributes, *VALIDITY]
    tracked_as = [F.col(c).alias(f"_t{i}") for i, c in enumerate(spec.tracked)]
    existing = current.select(
        F.col(nk).alias("_key"), F.lit(0).alias("_rank"), F.col("StartDate").alias("_day"),
        F.lit(True).alias("_existing"), *tracked_as, F.struct(*row_cols).alias("_row"),
    )
    row_types = {f.name: f.dataType for f in current.schema.fields}
    opened_row = F.struct(
        F.lit(None).cast(row_types[spec.surrogate_key]).alias(spec.surrogate_key),
        *[F.col(c).cast(row_types[c]).alias(c) for c in (nk, *spec.attributes)],
        F.col(day_col).alias("StartDate"),
        F.lit(None).cast("date").alias("EndDate"),
        F.lit(True).alias("IsCurrent"),
    )
    incoming = batches.select(
        F.col(nk).alias("_key"), F.lit(1).alias("_rank"), F.col(day_col).alias("_day"),
        F.lit(False).alias("_existing"), *tracked_as, opened_row.alias("_row"),
    )
    seq = existing.unionByName(incoming)
    types = {f.name: f.dataType for f in seq.schema.fields}
    initial = F.struct(
        *[F.lit(None).cast(types[f"_t{i}"]).alias(f"c{i}") for i in range(n)],
        F.lit(False).alias("started"),
        F.lit(None).cast(types["_row"]).alias("existing"),
        F.array().cast(T.ArrayType(types["_row"])).alias("opened"),
    )
    elements = F.struct("_rank", "_day", "_existing", *[f"_t{i}" for i in range(n)], "_row")
    folded = seq.groupBy("_key").agg(F.array_sort(F.collect_list(elements)).alias("_seq"))
    state = folded.select(F.aggregate("_seq", initial, _fold_step(n, spec.nulls_count)).alias("s"))
    opened = F.col("s.opened")
    # Each opened version ends where the next one starts; the last stays current.
    chained = F.transform(
        opened,
        lambda r, i: r.withField("EndDate", F.try_element_at(opened, i + 2)["StartDate"]).withField(
            "IsCurrent", i + 1 == F.size(opened)
        ),
    )
    # The existing current version is closed on the first day a new version opens.
    first_open = F.try_element_at(opened, F.lit(1))["StartDate"]
    closed = F.col("s.existing").withField("EndDate", F.coalesce(F.col("s.existing.EndDate"), first_open)).withField(
        "IsCurrent", F.size(opened) == 0
    )
    rows = F.when(F.col("s.existing").isNull(), chained).otherwise(F.concat(F.array(closed), chained))
    return state.select(F.explode(rows).alias("r")).select("r.*")


def scd2_apply(
    dim: DataFrame, batches: DataFrame, spec: Scd2Spec, day_col: str = "_day", key_offset: int | None = None
) -> DataFrame:
    """The whole dimension after applying ``batches`` (one row per key and day) in day order.

    ``dim`` is the dimension before the batches (possibly empty), with the
    columns of ``spec.columns``. Returned: untouched history, current versions
    (closed where a later batch changed them) and the newly opened versions,
    whose surrogate keys continue densely above the existing maximum.
    """
    dim = dim.select(*spec.columns)
    current = dim.filter(F.col("IsCurrent"))
    history = dim.filter(~F.col("IsCurrent") | F.col("IsCurrent").isNull())
    updated = apply_to_current(current, batches, spec, day_col)
    offset = max_key_value(dim, spec.surrogate_key) if key_offset is None else key_offset
    keyed = assign_dense_keys(
        updated, ["StartDate", spec.natural_key], spec.surrogate_key, offset, global_order=False
    )
    return history.unionByName(keyed.select(*spec.columns))
