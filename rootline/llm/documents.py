"""Column expressions and joins shared by the document operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rootline.plans.checkpoints import checkpoint

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_COPIES_AT_ONCE = 1 << 16


def doc_id() -> Column:
    """Return the document id cast to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the document text, replacing null with an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def label(name: str) -> Column:
    """Return a label column, such as ``lang`` or ``source``, cast to string."""
    return F.col(name).cast("string").alias(name)


def document_key(*labels: str) -> Column:
    """Build the ``doc`` key used to join results back to their input rows.

    The key is never null, and distinguishes rows that share an id but differ in text or labels.
    """
    return F.struct(
        doc_id(), F.xxhash64(text_or_empty()).alias("text_hash"), *map(label, labels)
    ).alias("doc")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Return all matches of the pattern, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def explode_numbered_copies(findings: DataFrame) -> DataFrame:
    """Explode each row into ``copies`` rows with a zero-based ``copy`` index, in chunks to bound array size."""
    last_index = F.col("copies") - 1
    chunks = findings.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), last_index, F.lit(_COPIES_AT_ONCE)))
    )
    chunk_indexes = F.sequence(
        "copy", F.least(F.col("copy") + (_COPIES_AT_ONCE - 1), last_index)
    )
    return chunks.withColumn("copy", F.explode(chunk_indexes)).drop("copies")


def explode_copies(findings: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times and drop that column."""
    return explode_numbered_copies(findings).drop("copy")


def pack_documents(docs: DataFrame, *labels: str) -> DataFrame:
    """Pack each document as ``(doc, row)``. The struct keeps input columns from colliding with internal ones."""
    return docs.select(document_key(*labels), F.struct("*").alias("row"))


def unpack_with_text(rows: DataFrame, text: Column) -> DataFrame:
    """Unpack ``row``, replacing its text. If the text changes, also update ``n_chars`` when present."""
    with_new_text = rows.select("row", text.alias("text"))
    updated_row = F.col("row").withField("text", F.col("text"))
    row_schema = rows.schema["row"].dataType
    if "n_chars" in row_schema.names:
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(row_schema["n_chars"].dataType)
        )
    is_unchanged = F.col("text").eqNullSafe(F.col("row.text"))
    return with_new_text.select(
        F.when(is_unchanged, F.col("row")).otherwise(updated_row).alias("row")
    ).select("row.*")


def exclude_documents(docs: DataFrame, excluded: DataFrame, *labels: str) -> DataFrame:
    """Anti-join documents with ``excluded`` on ``doc``. Text is shuffled only if the keys are too big to broadcast."""
    keys = checkpoint(excluded.select("doc"))
    hinted_keys = F.broadcast(keys.df) if keys.is_small else keys.df.hint("merge")
    return (
        pack_documents(docs, *labels)
        .join(hinted_keys, "doc", "left_anti")
        .select("row.*")
    )
