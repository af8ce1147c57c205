"""Raw JSON objects as cameras deliver them, taken into the stored silver tables as they arrive.

Objects that can't be read or can't enter silver are set aside with their full text and a reason; none of them stops the
stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..plans import bronze, loading
from ..sources import DayStore
from ..sources.tables import ENVELOPE_SCHEMA, flat_batches

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_one_object(text: Column) -> Column:
    """Whether a text is exactly one JSON object, with white space around it at most.

    Spark's reader stops where the first value ends and ignores the rest. So the text is read twice, as the only item of a
    list and as a member of an object with another one behind it: what goes beyond one value breaks one of them. Neither
    reading asks for a field of the text, so its values are checked but not made."""
    item = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(T.StructType([])), STRICT)
    member = F.from_json(F.concat(F.lit('{"a":'), text, F.lit(',"last":"1"}')), "last string", STRICT)
    return F.coalesce(text.rlike(r"^[ \t\r\n]*\{") & (F.size(item) == 1) & (member["last"] == "1"), F.lit(False))


def judged_objects(raw: DataFrame) -> DataFrame:
    """Objects (bronze_key, ingest_timestamp, texto) as batches with their verdicts, and ``situacao``: ok, invalido or
    ilegivel."""
    checked = raw.select("bronze_key", F.col("ingest_timestamp").alias("_at"), "texto", is_one_object(F.col("texto")).alias("_readable"))
    parsed = checked.withColumn("o", F.from_json(F.when(F.col("_readable"), F.col("texto")), ENVELOPE_SCHEMA, STRICT))
    batches = flat_batches(parsed.select("bronze_key", "_at", "texto", "_readable", "o.*"), "bronze_key", F.col("_at").alias("ingest_timestamp"),
                           "texto", "_readable")
    return bronze.with_status(batches).withColumns({
        "situacao": F.when(~F.col("_readable"), "ilegivel").when(F.col("entra"), "ok").otherwise("invalido"),
        "motivo": F.when(~F.col("_readable"), "not a single JSON object").otherwise(F.col("motivo"))})


def run(spark: SparkSession, raw: DataFrame, root: str, checkpoint: str) -> DayStore:
    """Takes in all objects that the stream ``raw`` has to offer now, then stops. A later run goes on from
    ``checkpoint``."""
    store = DayStore(spark, root)
    raw.writeStream.foreachBatch(lambda rows, _: loading.take_in(store, judged_objects(rows), F.col("texto"))).option(
        "checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    return store
