"""The corpus operators bound to the tables of a source folder, one function per question."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.llm import (
    chat,
    language,
    licenses,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    periodic_runs,
    repeated_text,
    sentence_pieces,
    token_files,
)
from shipshape.llm.tables import new_folder, read_table
from shipshape.llm.tokens import BYTE_BPE, WORD_BPE, tokenizer_path


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of one another, and which one of each group stays."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token of the corpus lies in training sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_path(BYTE_BPE))


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Which licences the documents mention, and where."""
    return licenses.scan(read_table(spark, folder, "documents"))


def _words_digest() -> Column:
    """A digest of the words of a text with one space between them."""
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "), F.lit(" "))
    return F.sha2(words, 256)


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What documents lose when passages of earlier documents are removed."""
    cleaned = repeated_text.remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", _words_digest().alias("kept_sha256"))


#: One vector in so many is searched for.
SEARCHED = 100


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % SEARCHED == 0)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files in document order and check every document read back."""
    files = token_files.write_token_files(read_table(spark, folder, "documents"), new_folder(spark, "tokens"),
                                          tokenizer_path(WORD_BPE))
    return token_files.read_token_files(spark, files)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix by source weights takes of every document."""
    return mixing.mix(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


#: One document in so many is held out of training, to measure accuracy on.
HELD_OUT = 5


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % HELD_OUT == 0, F.lit(False))
    model = language.fit(language.labelled_sample(docs.where(~held_out)))
    return language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score", "languages")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """What can be read back of ``turns`` (conv_id, turn, role, text) once formatted for training."""
    records = turns.select("conv_id", "turn", F.to_json(F.struct("role", "text"),
                                                        {"ignoreNullFields": "false"}).alias("record"))
    return chat.read_back(chat.format_records(records))


def sentence_piece_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The ids of every document's sentence pieces, and the text that they decode to, as digests.

    n_bytes is how many bytes of the text the pieces cover.
    """
    model = tokenizer_path(sentence_pieces.PIECE_BPE)
    encoded = sentence_pieces.encode(read_table(spark, folder, "documents"), model)
    digests = encoded.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.element_at("ends", -1).cast("long").alias("n_bytes"))
    return sentence_pieces.decode(digests, model).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"), "n_bytes")


def periodic_runs_of(docs: DataFrame) -> DataFrame:
    """The periodic runs of ``docs`` (doc_id, text): how many, the one that repeats most often, and digests.

    Of runs that repeat equally often the first one counts, then the one of the smallest period.
    """
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text"))
    more = lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)
    most = F.reduce("runs", F.get("runs", F.lit(0)), more)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("_most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "_most.start", "_most.length", "_most.period",
        F.expr("_most.length * 1000 div _most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), _words_digest().alias("collapsed_sha256"))
