"""Jobs over a folder's ``documents``, ``labels`` and ``pages`` tables, one function of (spark, folder) each."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.llm.common import stored, with_small
from evenhand.llm.exact_dedup import mark_exact_duplicates
from evenhand.llm.host_reputation import judge_urls, url_host, url_path
from evenhand.llm.line_dedup import drop_repeated_lines
from evenhand.llm.order_minhash import near_duplicates
from evenhand.llm.page_difference import extract_main_text
from evenhand.llm.quality_gam import AdditiveModel, score_quality, train_quality_model
from evenhand.llm.retrieval_packing import pack_documents
from evenhand.llm.source_mix import mix_sources
from evenhand.llm.substring_dedup import remove_repeated_passages
from evenhand.llm.token_files import read_token_files, write_token_files
from evenhand.llm.vector_codes import compress_vectors
from evenhand.llm.vectors import whole_vectors
from evenhand.llm.whitening import apply_whitening, distinct_vectors, fit_whitening, identity_error

#: Site sections judged by hand: verdict, host with all its subdomains, start of the path.
SITE_RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"),
              ("allow", "org", "/fr/"))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer in the folder that TOKENIZER_DIR names; the byte-level one if none is asked for."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each document, by exact text up to white space."""
    return mark_exact_duplicates(_table(spark, folder, "documents"))


#: The same result in plain SQL.
EXACT_DUPLICATES_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS t FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(t) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY t)
"""


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words that go because their passage of 50 words stands in an earlier document, and what is left."""
    found = remove_repeated_passages(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.when(
        F.col("kept_text").isNull(), F.col("words_sha256")).otherwise(F.sha2("kept_text", 256)).alias("kept_sha256"))


#: The same result in plain SQL, by comparing all windows.
REPEATED_PASSAGES_SQL = r"""
WITH split AS (
  SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
starts AS (SELECT doc_id, words, unnest(range(len(words) - 49)) AS pos FROM split WHERE len(words) >= 50),
windows AS (SELECT doc_id, pos, sha256(array_to_string(words[pos + 1:pos + 50], ' ')) AS w FROM starts),
firsts AS (SELECT doc_id, pos, min(doc_id) OVER (PARTITION BY w) AS first FROM windows),
gone AS (SELECT doc_id, list_distinct(flatten(list(range(pos, pos + 50)))) AS places
         FROM firsts WHERE first < doc_id GROUP BY doc_id),
kept AS (
  SELECT s.doc_id, len(words) AS n_words, coalesce(len(places), 0) AS n_removed,
         CASE WHEN places IS NULL THEN words ELSE
           list_transform(list_sort(list_filter(range(len(words)), lambda k: NOT list_contains(places, k))),
                          lambda k: words[k + 1]) END AS kept
  FROM split s LEFT JOIN gone g USING (doc_id))
SELECT doc_id, n_words, n_removed, sha256(coalesce(array_to_string(kept, ' '), '')) AS kept_sha256 FROM kept
"""


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document, with sources weighing 1, 2, 3 in turn."""
    mixed = mix_sources(_table(spark, folder, "documents"))
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def is_held_out(doc_id: Column) -> Column:
    """A third of all ids, never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def quality_model(docs: DataFrame, folder: str) -> AdditiveModel:
    """The model that the folder's quality labels teach, but for the held-out ones."""
    labels = _table(docs.sparkSession, folder, "labels")
    return train_quality_model(docs, labels.where(~is_held_out(F.col("doc_id"))))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, and whether its label was kept out of training."""
    docs = _table(spark, folder, "documents")
    scored = score_quality(docs.select("doc_id", "text"), quality_model(docs, folder))
    return scored.select("row.doc_id", is_held_out(F.col("row.doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of three lines, or of 50 words, that stand earlier in the corpus."""
    cleaned = drop_repeated_lines(_table(spark, folder, "documents"))
    return cleaned.select("row.doc_id", "n_lines", "n_removed", F.col("kept_text").alias("text"))


#: The same result in plain SQL, by comparing all windows.
REPEATED_LINES_SQL = r"""
WITH split AS (SELECT doc_id, text, string_split(text, chr(10)) AS lines FROM documents),
starts AS (SELECT doc_id, lines, n, unnest(range(len(lines) - n + 1)) AS pos
           FROM split, (VALUES (1), (2), (3)) AS lengths(n) WHERE len(lines) >= n),
windows AS (SELECT doc_id, pos, n, lines[pos + 1:pos + n] AS w FROM starts),
long AS (SELECT * FROM windows
         WHERE n = 3 OR len(regexp_extract_all(array_to_string(w, chr(10)), '[^\x20\x09-\x0D]+')) >= 50),
firsts AS (SELECT doc_id, pos, n, row_number() OVER (PARTITION BY w ORDER BY doc_id, pos) AS place FROM long),
gone AS (SELECT doc_id, list_distinct(flatten(list(range(pos, pos + n)))) AS places
         FROM firsts WHERE place > 1 GROUP BY doc_id)
SELECT doc_id, coalesce(len(lines), 0) AS n_lines, coalesce(len(places), 0) AS n_removed,
       CASE WHEN places IS NULL THEN text ELSE coalesce(array_to_string(
         list_transform(list_filter(range(len(lines)), lambda k: NOT list_contains(places, k)),
                        lambda k: lines[k + 1]), chr(10)), '') END AS text
FROM split LEFT JOIN gone USING (doc_id)
"""


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document, and whether it stays."""
    return near_duplicates(_table(spark, folder, "documents"))


def labelled_pages(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Host and outcome of the pages that show a labelled document: its number is the path's last part."""
    number = F.regexp_extract(url_path(F.col("url")), r"/(\d{1,18})(?:\.html?)?/?$", 1).try_cast("long")
    shown = pages.select(url_host(F.col("url")).alias("host"), number.alias("doc_id"))
    return shown.join(labels.select("doc_id", F.col("quality").alias("good")), "doc_id")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for every page's url, by site rules and then by its host's reputation."""
    pages = _table(spark, folder, "pages")
    judged = judge_urls(pages.select("page_id", "url"), labelled_pages(pages, _table(spark, folder, "labels")), SITE_RULES)
    return judged.select("row.page_id", "host", "path", "rule", "verdict", "reputation", "labelled")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of at most 1024 tokens."""
    pieces = pack_documents(_table(spark, folder, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    texts = extract_main_text(_table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's token ids lie in the compressed token files, read back from them."""
    docs = _table(spark, folder, "documents")
    written = write_token_files(docs, tokenizer_file("word_bpe_49k.json"))
    return read_token_files(spark, written, docs.schema["doc_id"].dataType.simpleString()).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 leading whitened components of every embedding, in steps of 1/64."""
    rows = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    vectors = whole_vectors(rows, "embedding", 64, 1_000_000)
    vectors = vectors.select(F.struct("row.vec_id").alias("row"), "x")
    distinct = distinct_vectors(vectors)
    model = fit_whitening(distinct)
    error = identity_error(distinct, model)
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    parts = apply_whitening(vectors, model).select("row.vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return parts.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                        "whitened", F.get(explained, "place").alias("explained"), F.lit(error).alias("identity_error"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """A code of four bytes for every embedding, in steps of 1/1024, and how far the codes of each label are off."""
    rows = _table(spark, folder, "embeddings").select("vec_id", "label", "embedding")
    vectors = whole_vectors(rows, "embedding", 1024)
    coded, codebooks = compress_vectors(vectors.select(F.struct("row.vec_id", "row.label").alias("row"), "x"), "vec_id")
    listed = ",".join(map(str, codebooks.reshape(-1).tolist()))
    coded = stored(coded.select("row.*", "codes", "error").withColumns(
        {"_none": F.col("label").isNull(), "_label": F.coalesce("label", F.lit(0))}), "coded_vectors")
    labels = stored(coded.groupBy("_none", "_label").agg(F.sum("error").alias("label_error")), "label_errors")
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return with_small(coded, labels, ["_none", "_label"]).select(
        "vec_id", code.alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(listed.encode()).hexdigest()).alias("codebooks_sha256"))
