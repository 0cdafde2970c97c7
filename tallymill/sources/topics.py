"""Read streams of text messages from Kafka topics or directories."""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def parse_source_settings(source: str) -> tuple[str, dict[str, str]]:
    """Parse ``kafka://broker:port[,broker:port]/topic`` or a directory path into a Spark format and options."""
    url = urlsplit(source)
    if url.scheme != "kafka":
        return "text", {"path": source, "recursiveFileLookup": "true"}
    topic = url.path.strip("/")
    if not url.netloc or not topic:
        raise ValueError(f"Expected kafka://broker:port/topic, not {source}")
    return "kafka", {
        "kafka.bootstrap.servers": url.netloc,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }


def read_messages(
    spark: SparkSession, source: str, column: str, **options: object
) -> DataFrame:
    """Stream a Kafka topic's values, or the lines of files arriving in a directory, as the string ``column``.

    Kafka sources require Spark's Kafka connector on the classpath.
    """
    source_format, source_options = parse_source_settings(source)
    stream = (
        spark.readStream.format(source_format)
        .options(**{**source_options, **options})
        .load()
    )
    return stream.select(F.col("value").cast("string").alias(column))
