"""Fetched launch API documents: JSON bodies parsed to Spark variants (no Python in the path).

``try_parse_json`` yields null for a body that is not valid JSON, so cut-off documents are
detected per row without failing the job. It stops at the end of the first value, so a body is parsed
as the first of two array elements, the second its own hash: text after the document breaks that form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BAD_JSON = "bad_json"
NO_RESULTS = "no_results"


def with_document(docs: DataFrame) -> DataFrame:
    """Add ``doc`` (variant or null), ``is_object`` and ``results`` (array of variants or null)."""
    closing = F.sha1("body")
    pair = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), "body", F.lit(',"'), closing, F.lit('"]'))), "$", "array<variant>")
    last = F.try_variant_get(F.try_element_at(pair, F.lit(2)), "$", "string")
    doc = F.when((F.size(pair) == 2) & (last == closing), F.try_element_at(pair, F.lit(1)))
    return (
        docs.withColumn("doc", doc)
        .withColumn("is_object", F.coalesce(F.schema_of_variant("doc").startswith("OBJECT"), F.lit(False)))
        .withColumn(
            "results",
            F.when(F.col("is_object"), F.try_variant_get("doc", "$.results", "array<variant>")),
        )
    )


def image_urls(docs: DataFrame) -> DataFrame:
    """One row per results element whose ``image`` is a string: fetch_id, position, image, file_name."""
    elements = with_document(docs).select("fetch_id", F.posexplode("results").alias("position", "element"))
    image = F.variant_get("element", "$.image", "variant")
    typed = elements.select(
        "fetch_id",
        F.col("position").cast("int").alias("position"),
        F.when(F.schema_of_variant(image) == "STRING", F.try_variant_get("element", "$.image", "string")).alias("image"),
    ).filter(F.col("image").isNotNull())
    return typed.withColumn("file_name", F.substring_index("image", "/", -1))


def quarantine(docs: DataFrame) -> DataFrame:
    """Documents that are not one JSON object (``bad_json``) or carry no results array (``no_results``)."""
    parsed = with_document(docs)
    reason = F.when(~F.col("is_object"), F.lit(BAD_JSON)).when(F.col("results").isNull(), F.lit(NO_RESULTS))
    return parsed.select(
        "fetch_id", "fetched_at", reason.alias("reason"), F.length("body").cast("int").alias("body_chars")
    ).filter(F.col("reason").isNotNull())
