"""The record collection: kill, round and match records as JSON documents.

Each document is one ``body`` string holding a JSON object whose ``event`` field
is ``kill``, ``roundResults`` or ``matchEnd``. Bodies are parsed once against an
explicit schema; Catalyst prunes that schema to the fields a query reads. Every
field is held as a variant first so that a value converts only when its JSON type
fits the column (see :mod:`matchlens.functions.json_fields`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlens.functions.json_fields import typed
from matchlens.sources.tables import read_table

KILL, ROUND, MATCH = "kill", "roundResults", "matchEnd"

# Stored fields of the collection and their column types, in record order:
# the shared head, then kill, round and match fields.
COLLECTION_FIELDS = [
    ("event", "string"), ("demo", "string"), ("map", "string"),
    ("killerid", "bigint"), ("killerposition", "string"), ("killerweapon", "string"),
    ("headshot", "boolean"), ("penetrated", "int"), ("killedid", "bigint"), ("killedposition", "string"),
    ("roundnumber", "int"), ("ctscore", "int"), ("tscore", "int"), ("ctsurvivors", "int"), ("tsurvivors", "int"),
    ("ctstartmoney", "int"), ("tstartmoney", "int"), ("ctequipvalue", "int"), ("tequipvalue", "int"),
    ("ctsaved", "int"), ("tsaved", "int"), ("ctwalk", "double"), ("twalk", "double"),
    ("ctkills", "int"), ("tkills", "int"), ("ctdeaths", "int"), ("tdeaths", "int"),
    ("ctassists", "int"), ("tassists", "int"), ("plants", "int"), ("defuses", "int"),
    ("topfraggerid", "bigint"), ("topfraggerkills", "int"), ("winningfaction", "string"),
    ("ctequipment", "string"), ("tequipment", "string"),
    ("endtime", "double"), ("clientname", "string"), ("networkprotocol", "int"), ("protocol", "int"),
    ("signonlength", "int"), ("playbacktime", "double"), ("firstroundwinner", "string"), ("lastroundwinner", "string"),
]

BODY_SCHEMA = T.StructType([T.StructField(name, T.VariantType()) for name, _ in COLLECTION_FIELDS])


def parse_collection(docs: DataFrame) -> DataFrame:
    """Typed collection rows from ``(doc_id, body)`` documents.

    A body that is not a JSON object gives a row with only ``doc_id`` set. Unknown
    fields are ignored; a missing field or a value of the wrong JSON type is null.
    """
    parsed = docs.select("doc_id", F.from_json("body", BODY_SCHEMA).alias("_j"))
    # Fields are taken out in their own projection, so Catalyst can prune the
    # parsed schema to the fields a query reads before they are typed.
    raw = parsed.select("doc_id", *[F.col("_j")[name].alias(name) for name, _ in COLLECTION_FIELDS])
    return raw.select("doc_id", *[typed(F.col(name), t).alias(name) for name, t in COLLECTION_FIELDS])


def read_event_collection(spark: SparkSession, folder: str) -> DataFrame:
    """The whole record collection of ``folder`` as one typed table."""
    return parse_collection(read_table(spark, folder, "event_docs"))


def records(collection: DataFrame, event: str) -> DataFrame:
    """Documents of one record kind, by exact, case-sensitive tag."""
    return collection.where(F.col("event") == event)


def load_documents(spark: SparkSession, path: str, fmt: str = "parquet", id_field: str = "_id") -> DataFrame:
    """Collection documents ``(doc_id, body)`` from an export.

    ``parquet``: a table with ``doc_id`` and ``body`` columns. ``json``: JSON-lines
    text, one document per line; ``doc_id`` is the document's ``id_field`` (an
    ``{"$oid": ...}`` object or a plain value), or a hash of the line when absent.
    """
    if fmt == "parquet":
        return spark.read.parquet(path).select("doc_id", "body")
    if fmt != "json":
        raise ValueError(f"unsupported collection format {fmt}")
    lines = spark.read.text(path).where(F.trim("value") != "")
    oid = F.get_json_object("value", f"$.{id_field}.$oid")
    plain = F.get_json_object("value", f"$.{id_field}")
    doc_id = F.coalesce(oid, plain, F.substring(F.sha2("value", 256), 1, 24))
    return lines.select(doc_id.alias("doc_id"), F.col("value").alias("body"))


def scan_events(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The typed collection of an export in ``fmt`` (see :func:`load_documents`)."""
    return parse_collection(load_documents(spark, path, fmt))


def write_documents(df: DataFrame, path: str, fmt: str = "json") -> None:
    """Save rows as documents: JSON lines keep null fields as JSON null; Parquet keeps the columns."""
    writer = df.write.mode("overwrite")
    if fmt == "json":
        writer.option("ignoreNullFields", "false").json(path)
    else:
        writer.format(fmt).save(path)
