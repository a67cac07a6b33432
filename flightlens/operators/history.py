"""How the status and delays of a departure developed: every version, which the raw documents overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions import variants as V
from flightlens.operators import raw_merge as RM
from flightlens.operators.warehouse import DELAY_SPELLINGS

_SPELLED = [*DELAY_SPELLINGS, *DELAY_SPELLINGS.values()]


def delay_history(delays_raw: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per version of a departure's status and delays, with the time from which and until which it held.

    The observations are those of the raw merge, in its order: stored documents and feed records. A version lasts
    while the merged document keeps equal values, nulls equalling nulls; a value that returns later starts a new
    one. `valid_from` is the collection time of its first observation, null if unknown; `valid_to` is null for
    the version that still holds. Landing order and repeated landings change nothing.

    Observations are first reduced to one row per departure and collection time, in every task before the
    shuffle, so a key that holds a large share of them costs one narrow row per poll.
    """
    stored = RM.current_observations(delays_raw, RM.FEED_KEY)
    seen = stored.unionByName(RM.feed_observations(responses, "delays"), allowMissingColumns=True)

    def carried(name: str):
        """What an observation says about a field, at the time it was set; null where it does not carry it."""
        value = F.col("fields")[name]
        number = V.to_bigint(V.lenient_int_wide(value)) if name in _SPELLED else F.lit(None).cast("bigint")
        text = V.text_or_json(value) if name == "status" else F.lit(None).cast("string")
        return F.when(value.isNotNull(), F.struct(F.lit(name).alias("name"), F.coalesce(F.col("field_ord")[name], F.col("ord")).alias("ord"),
                                                  F.struct((~V.is_json_null(value)).alias("given"), number.alias("number"), text.alias("text")).alias("value")))

    fields = [*_SPELLED, "status"]
    bare = F.struct(F.lit(None).cast("string").alias("name"), F.col("ord"), F.lit(None).cast("struct<given:boolean,number:bigint,text:string>").alias("value"))
    said = seen.select(*RM.FEED_KEY, F.explode(F.array_compact(F.array(*map(carried, fields), bare))).alias("e"))
    last = lambda name: F.max(F.when(F.col("e.name") == name, F.struct("e.ord", "e.value"))).alias(name)
    moments = said.groupBy(*RM.FEED_KEY, F.col("e.ord.t").alias("at")).agg(*map(last, fields))

    order = Window.partitionBy(*RM.FEED_KEY).orderBy(F.col("at").asc_nulls_first())
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    document = moments.select(*RM.FEED_KEY, "at", *(F.last(f"{f}.value", ignorenulls=True).over(so_far).alias(f) for f in fields))
    delays = [F.when(F.col(f"{main}.given"), F.col(f"{main}.number")).otherwise(F.col(f"{other}.number")).alias(main) for main, other in DELAY_SPELLINGS.items()]
    values = document.select(*RM.FEED_KEY, "at", F.struct(F.col("status.text").alias("status"), *delays).alias("v"))
    versions = values.withColumn("before", F.lag("v").over(order)).where(~F.col("v").eqNullSafe(F.col("before")))
    return versions.select(*RM.FEED_KEY, F.col("at").alias("valid_from"), F.lead("at").over(order).alias("valid_to"), "v.*")
