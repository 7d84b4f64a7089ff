"""Read the control topic as a stream of records from Kafka or a directory of Parquet files."""

import json
import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadwright.errors import SettingsError
from loadwright.folders import Folder
from loadwright.operators.control_records import RECORD_SCHEMA
from loadwright.settings import Settings

# Defaults for the consumer properties that can be set without a prefix.
_CONSUMER_DEFAULTS = {
    "bootstrap.servers": None,
    "group.id": None,
    "auto.offset.reset": "latest",
    "enable.auto.commit": "false",
}
# Spark's Kafka source sets these itself and rejects them as options.
_SPARK_MANAGED_PROPERTIES = (
    "auto.offset.reset",
    "enable.auto.commit",
    "key.deserializer",
    "value.deserializer",
)
_SOURCE_OPTION_PREFIX = "topic.option."
_BACKLOG_FILE = "backlog.json"

_logger = logging.getLogger(__name__)


def consumer_properties(settings: Settings) -> dict[str, str]:
    """Resolve consumer properties. ``property.*`` settings override unprefixed ones, which override defaults."""
    unprefixed = {
        name: settings.get(name, default)
        for name, default in _CONSUMER_DEFAULTS.items()
    }
    properties = {
        name: value for name, value in unprefixed.items() if value
    } | settings.under("property.")
    if properties["auto.offset.reset"] not in ("earliest", "latest"):
        raise SettingsError("auto.offset.reset must be earliest or latest")
    return properties


def kafka_options(settings: Settings) -> dict[str, str]:
    """Build the options for Spark's Kafka source."""
    properties = consumer_properties(settings)
    if "bootstrap.servers" not in properties:
        raise SettingsError("set either bootstrap.servers or topic.folder")
    if properties["enable.auto.commit"].lower() == "true":
        _logger.warning(
            "enable.auto.commit has no effect: offsets are kept in the stream's checkpoint"
        )
    return {
        "subscribe": settings.require("topic.name"),
        "startingOffsets": properties["auto.offset.reset"],
        **{
            f"kafka.{name}": value
            for name, value in properties.items()
            if name not in _SPARK_MANAGED_PROPERTIES
        },
        **settings.under(_SOURCE_OPTION_PREFIX),
    }


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to control records with UTC timestamps."""
    return kafka_df.selectExpr(
        "partition AS partition_no",
        "offset AS msg_offset",
        "topic",
        "make_valid_utf8(CAST(key AS string)) AS msg_key",
        "make_valid_utf8(CAST(value AS string)) AS msg_value",
        "TIMESTAMP_NTZ '1970-01-01' + unix_micros(timestamp) * INTERVAL 1 MICROSECOND AS msg_ts",
    )


def read_file_stream(
    spark: SparkSession, path: str, schema: StructType | str, **options: str
) -> DataFrame:
    """Read a Parquet directory or single file as a stream, regardless of file age."""
    parent, name = posixpath.split(path.rstrip("/"))
    reader = (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, maxFileAge="36500d")
        .options(**options)
    )
    # Spark only streams a single file through a glob, so wrap the name in braces.
    return reader.parquet(posixpath.join(parent, f"{{{name}}}"))


def read_topic_stream(
    spark: SparkSession, settings: Settings, checkpoint: str
) -> DataFrame:
    """Read the configured topic as a stream for the consumer whose progress is stored in ``checkpoint``.

    ``auto.offset.reset`` only applies on the first start; later runs resume from the checkpoint.
    """
    if not (topic_dir := settings.get("topic.folder")):
        return from_kafka(
            spark.readStream.format("kafka").options(**kafka_options(settings)).load()
        )
    checkpoint_dir = Folder(spark, checkpoint)
    if not checkpoint_dir.has(_BACKLOG_FILE):
        from_latest = consumer_properties(settings)["auto.offset.reset"] == "latest"
        checkpoint_dir.write(
            _BACKLOG_FILE,
            json.dumps(_end_offsets(spark, topic_dir) if from_latest else []).encode(),
        )
    records_df = read_file_stream(
        spark, topic_dir, RECORD_SCHEMA, **settings.under(_SOURCE_OPTION_PREFIX)
    )
    if backlog_offsets := json.loads(checkpoint_dir.read(_BACKLOG_FILE)):
        map_args = ", ".join(
            f"{partition}, {offset}L" for partition, offset in backlog_offsets
        )
        return records_df.where(
            f"(msg_offset <= try_element_at(map({map_args}), partition_no)) IS NOT TRUE"
        )
    return records_df


def _end_offsets(spark: SparkSession, topic_dir: str) -> list[tuple[int, int]]:
    """Return the highest offset in each topic partition."""
    records_df = spark.read.schema(RECORD_SCHEMA).parquet(
        topic_dir, recursiveFileLookup=True
    )
    return records_df.groupBy("partition_no").agg(F.max("msg_offset")).collect()
