"""Heuristic encoding detection from a text file's leading bytes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlens.sources import unpack

HEAD_BYTES = 100_000

# Ordered longest first, because the UTF-16LE BOM is a prefix of the UTF-32LE BOM.
BYTE_ORDER_MARKS = {
    "FFFE0000": "utf-32",
    "0000FEFF": "utf-32",
    "EFBBBF": "utf-8-sig",
    "FFFE": "utf-16",
    "FEFF": "utf-16",
}
SINGLE_BYTE_ENCODINGS = ("latin-1", "windows-1252", "cp850", "mac-roman")
PORTUGUESE_CHARACTERS = "áàâãçéêíóôõúüÁÀÂÃÇÉÊÍÓÔÕÚÜºª°§\xa0–—‘’“”€"


def sample_text_files(archives: DataFrame, registry_files: DataFrame) -> DataFrame:
    """Return each text file's leading bytes (``head``) and whether the whole file is valid UTF-8."""
    members = unpack.archive_members(archives, HEAD_BYTES)
    archive_samples = members.filter(F.col("kind").isin(*unpack.TEXT_KINDS)).select(
        F.lit("archives").alias("source"),
        "url",
        "member",
        "size_bytes",
        "head",
        (F.col("encoding") != "latin-1").alias("is_utf8"),
    )
    registry_samples = registry_files.filter(F.col("content").isNotNull()).select(
        F.lit("registry_files").alias("source"),
        "url",
        F.length("content").alias("size_bytes"),
        F.substring("content", 1, HEAD_BYTES).alias("head"),
        F.is_valid_utf8(F.col("content").cast("string")).alias("is_utf8"),
    )
    return archive_samples.unionByName(registry_samples, allowMissingColumns=True)


def guess_encodings(samples: DataFrame) -> DataFrame:
    """Infer encodings from the BOM, then null bytes, then UTF-8 validity, then letter frequency.

    An inconclusive sample, such as plain ASCII, falls back to UTF-8 with confidence 0.5.
    ``confirmed`` is false if UTF-8 was inferred but the whole file is not valid UTF-8.
    """
    text = F.col("text")
    is_truncated = F.col("size_bytes") > F.length("head")
    trimmed = F.when(
        is_truncated, F.regexp_replace(text, r"[\xC2-\xF4][\x80-\xBF]{0,2}\z", "")
    )
    is_utf8 = F.is_valid_utf8(
        F.encode(trimmed.otherwise(text), "ISO-8859-1").cast("string")
    )
    non_ascii_count = F.length("high")
    null_ratio = F.try_divide(F.regexp_count(text, F.lit(r"\x00")), F.length(text))
    utf16_encoding = F.when(F.instr(text, "\0") % 2 == 0, "utf-16-le").otherwise(
        "utf-16-be"
    )
    prefix = F.hex(F.substring("head", 1, 4))
    bom_matches = [
        F.when(prefix.startswith(bom), name) for bom, name in BYTE_ORDER_MARKS.items()
    ]
    best_score = F.greatest(*(_letter_score(name) for name in SINGLE_BYTE_ENCODINGS))

    def build_result(encoding: Column | str, confidence: Column | float) -> Column:
        confidence = F.lit(confidence).cast("double")
        return F.struct(
            F.lit(encoding).alias("encoding"), confidence.alias("confidence")
        )

    result = (
        F.when(F.col("marked").isNotNull(), build_result(F.col("marked"), 1.0))
        .when(
            null_ratio > 0.25,
            build_result(utf16_encoding, F.least(null_ratio * 2, F.lit(1.0))),
        )
        .when(non_ascii_count == 0, build_result("utf-8", 0.5))
        .when(is_utf8, build_result("utf-8", 1 - F.pow(0.5, non_ascii_count)))
        .otherwise(
            build_result(
                best_score["encoding"], best_score["letters"] / non_ascii_count
            )
        )
    )
    confirmed = F.col("is_utf8") | ~F.col("verdict.encoding").startswith("utf-8")
    return (
        samples.withColumns(
            {"text": F.decode("head", "ISO-8859-1"), "marked": F.coalesce(*bom_matches)}
        )
        .withColumn("high", F.regexp_replace(text, r"[\x00-\x7F]+", ""))
        .withColumn("verdict", result)
        .select(
            "source",
            "url",
            "member",
            "size_bytes",
            "verdict.*",
            confirmed.alias("confirmed"),
        )
    )


def _letter_score(encoding: str) -> Column:
    """Score ``encoding`` by how many non-ASCII bytes decode to Portuguese characters.

    Ties go to the encoding listed first in `SINGLE_BYTE_ENCODINGS`.
    """
    escapes = "".join(
        rf"\x{byte:02X}" for byte in PORTUGUESE_CHARACTERS.encode(encoding, "ignore")
    )
    return F.struct(
        F.regexp_count("high", F.lit(f"[{escapes}]")).alias("letters"),
        F.lit(-SINGLE_BYTE_ENCODINGS.index(encoding)).alias("precedence"),
        F.lit(encoding).alias("encoding"),
    )
