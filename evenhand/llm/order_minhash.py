"""Near-duplicate documents by order MinHash sketches and banded alignment."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenhand.llm.common import WordNames, mix, slices, stored, words_of

SHINGLE = 3
SIMILARITY = 0.8
#: Sketches per document, and sampled shingles in each. With every fifth word changed here and there, two texts
#: share a third of all their shingles and agree on one sketch in nine: sixty-four miss them once in two thousand times.
SKETCHES = 64
SAMPLED = 2
#: Where a bucket's rows have more partners of other classes than this, on average, they are compared in blocks.
PARTNERS = 20
#: Words that stand so often in a text keep their row of the alignment matrix; in a short text all words do.
FREQUENT, SHORT = 32, 5_000
#: About how many rows of one bucket are compared with as many others in one task.
BLOCK = 500
#: The same for texts compared in blocks, and about how many words such a block holds at most.
GROUP_BLOCK, GROUP_WORDS = 1_000, 4_000_000
#: Words are counted in so many cells, each up to so many times, to bound what two texts have in common.
CELLS, COUNTED = 2_048, 4
MOST_TASKS = 1_000

_MULTIPLIERS = np.random.default_rng(2024).integers(1, 1 << 63, SKETCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def labelled_shingles(names: np.ndarray) -> np.ndarray:
    """Names of the runs of three words in text order, each mixed with how often it has stood before.

    A text of fewer words is one shingle.
    """
    if len(names) < SHINGLE:
        names = np.append(names, np.zeros(SHINGLE - len(names), np.uint64))
    count = len(names) - SHINGLE + 1
    runs = names[:count]
    for k in range(1, SHINGLE):
        runs = mix(runs, names[k:count + k])
    order = np.argsort(runs, kind="stable")
    ordered = runs[order]
    new = np.append(True, ordered[1:] != ordered[:-1])
    place = np.arange(count) - np.maximum.accumulate(np.where(new, np.arange(count), 0))
    occurrence = np.empty(count, np.uint64)
    occurrence[order] = place
    return mix(runs, occurrence)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """One name per sketch: the shingle with the smallest hash of that sketch from each half of the text, in order.

    Spreading the sample keeps apart texts that share one long passage and nothing else: the passage cannot
    supply both.
    """
    edges = [len(shingles) * k // SAMPLED for k in range(SAMPLED + 1)]
    out = np.arange(SKETCHES, dtype=np.uint64)
    step = max(1, 2_000_000 // len(shingles))
    for at in range(0, SKETCHES, step):
        hashes = shingles * _MULTIPLIERS[at:at + step, None]
        hashes ^= hashes >> np.uint64(31)
        for start, end in zip(edges, edges[1:], strict=False):
            if start < end:
                chosen = start + hashes[:, start:end].argmin(axis=1)
                out[at:at + step] = mix(out[at:at + step], shingles[chosen])
    return out


class WordPlaces:
    """Where each word of a text stands, found once for all texts it is aligned with."""

    def __init__(self, words: np.ndarray):
        self.size = len(words)
        self.words, of_word, self.often = np.unique(words, return_inverse=True, return_counts=True)
        self.order, self.ends = np.argsort(of_word, kind="stable"), np.cumsum(self.often)
        self.number: dict[int, int] = {}
        self.masks: dict[int, int] = {}

    def common(self, other: np.ndarray) -> int:
        """How many words both texts have, in whatever order."""
        words, often = np.unique(other, return_counts=True)
        if not len(words) or not self.size:
            return 0
        at = np.minimum(np.searchsorted(words, self.words), len(words) - 1)
        return int(np.minimum(self.often, np.where(words[at] == self.words, often[at], 0)).sum())

    def mask(self, word: int) -> int:
        """One bit per place of the word; those of the rarer words of a long text are made when needed."""
        found = self.masks.get(word)
        if found is None:
            if not self.number:
                self.number = {w: k for k, w in enumerate(self.words.tolist())}
            k = self.number.get(word)
            places = [] if k is None else self.order[self.ends[k] - self.often[k]:self.ends[k]].tolist()
            found = sum(1 << i for i in places)
            if self.size <= SHORT or len(places) >= FREQUENT:
                self.masks[word] = found
        return found


def aligned_share(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY, places: WordPlaces | None = None) -> float:
    """Aligned words over the longer text's words, for a banded alignment; 0 for texts that cannot reach ``least``.

    Neither their lengths nor the words they have in common, in whatever order, may rule it out. Texts that agree
    on a share of ``least`` never shift by more than the rest of the longer one, so the band loses nothing that
    could pass. One integer holds a whole row of the alignment matrix, a bit per word, so memory does not grow
    with the square of the length. ``places`` are those of ``a``, if they are known.
    """
    longest = max(len(a), len(b))
    if not longest or min(len(a), len(b)) < least * longest:
        return float(not longest)
    places = places or WordPlaces(a)
    if places.common(b) < least * longest:
        return 0.0
    band = int((1 - least) * longest) + 1
    everything, row = (1 << len(a)) - 1, (1 << len(a)) - 1
    window = (1 << (2 * band + 1)) - 1
    for j, word in enumerate(b.tolist()):
        hits = places.mask(word)
        if hits:
            hits &= row & (window << (j - band) if j >= band else window >> (band - j))
            row = ((row + hits) | (row - hits)) & everything
    return (len(a) - row.bit_count()) / longest


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    memory = WordNames()
    for batch in slices(batches, "text"):
        digests, packed, sizes, sketches = [], [], [], []
        for text in batch.column("text").to_pylist():
            words = words_of(text)
            names = memory.of(words)
            digests.append(hashlib.blake2b(b" ".join(words), digest_size=16).digest())
            packed.append((names >> np.uint64(32)).astype("<u4").tobytes())
            sizes.append(len(words))
            sketches.append(sketch(labelled_shingles(names)).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(digests, pa.binary()), pa.array(sizes, pa.int64()),
             pa.array(packed, pa.binary()),
             pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * SKETCHES),
                                      pa.array(np.concatenate(sketches)))],
            names=["id", "words_digest", "n_words", "words", "sketches"])


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = batch.column("a_words"), batch.column("b_words")
        share = [aligned_share(np.frombuffer(x.as_py(), "<u4"), np.frombuffer(y.as_py(), "<u4")) for x, y in zip(a, b, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(share, pa.float64())],
                                         names=["a", "b", "similarity"])


def common_bound(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Two matrices whose products bound from above how many words two texts have in common.

    Words are counted in ``CELLS`` cells. Two texts have at most the smaller count of each cell in common. As a sum
    over levels it is a product of zeros and ones; what exceeds the last level is bounded as a whole (second matrix).
    """
    counts = np.zeros((len(texts), CELLS), np.int32)
    for row, words in zip(counts, texts, strict=True):
        row += np.bincount((words * np.uint32(0x9E3779B1) >> np.uint32(21)).astype(np.int64), minlength=CELLS)
    levels = np.concatenate([counts > k for k in range(COUNTED)], axis=1).astype(np.float32)
    return levels, np.maximum(counts - COUNTED, 0).sum(axis=1)


def block_links(texts: list[np.ndarray], classes: np.ndarray, low: np.ndarray, high: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of near duplicates, one of ``low`` and one of ``high``, that join all classes which such pairs join.

    Every pair of different classes is aligned unless its lengths or its words in common rule it out. Once two
    texts are of one class, over others too, they need no link of their own.
    """
    classes, sizes = classes.copy(), np.array([len(t) for t in texts])
    levels, above = common_bound(texts)
    common = levels[low] @ levels[high].T + np.minimum(above[low][:, None], above[high])
    longest = np.maximum(sizes[low][:, None], sizes[high])
    possible = np.minimum(common, np.minimum(sizes[low][:, None], sizes[high])) >= SIMILARITY * longest
    links, done = [], np.zeros(len(texts), bool)
    for a, bound, likely in zip(low, common, possible, strict=True):
        done[a] = True
        chosen = np.flatnonzero(likely & ~done[high] & (classes[high] != classes[a]))
        others = high[chosen[np.argsort(-bound[chosen])]]
        places = WordPlaces(texts[a]) if len(others) else None
        while len(others):
            b, others = others[0], others[1:]
            if aligned_share(texts[a], texts[b], places=places) >= SIMILARITY:
                links.append((a, b))
                classes[classes == classes[b]] = classes[a]
                others = others[classes[others] != classes[a]]
    return links


def _block_links(rows: pa.Table) -> pa.Table:
    ids, block = rows["id"].combine_chunks(), rows["block"].to_numpy()
    texts = [np.frombuffer(w.as_py(), "<u4") for w in rows["words"]]
    classes = rows["class"].combine_chunks().dictionary_encode().indices.to_numpy()
    links = block_links(texts, classes, *(np.flatnonzero(block == rows[end][0].as_py()) for end in ("low", "high")))
    return pa.table({name: ids.take(pa.array([link[k] for link in links], pa.int64())) for k, name in enumerate("ab")})


def _with_words(pairs: DataFrame, words: DataFrame) -> DataFrame:
    left = words.select(F.col("id").alias("a"), F.col("words").alias("a_words"))
    right = words.select(F.col("id").alias("b"), F.col("words").alias("b_words"))
    return pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "a_words", "b_words")


def align_pairs(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """The ``similarity`` of each pair (``a``, ``b``) of ids in ``words``."""
    kind = words.schema["id"].dataType.simpleString()
    return _with_words(pairs, words).mapInArrow(_aligned, f"a {kind}, b {kind}, similarity double")


def connected(links: DataFrame) -> DataFrame:
    """``id`` and ``class`` of every id in the links (``a``, ``b``); ids linked over any number of links share one.

    Each round joins every id to its smallest neighbour and keeps only the links between the groups so made,
    which are few after the first round. Then the groups' names are handed back down. A class is named by its
    smallest id.
    """
    rounds = []
    while not rounds or not links.isEmpty():
        both = links.select("a", "b").union(links.select("b", "a"))
        groups = stored(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("a")).alias("class")), "groups")
        rounds.append(groups)
        ends = (links.join(groups.select(F.col("id").alias("a"), F.col("class").alias("low")), "a")
                .join(groups.select(F.col("id").alias("b"), F.col("class").alias("high")), "b"))
        links = stored(ends.where("low != high").select(F.least("low", "high").alias("a"), F.greatest("low", "high").alias("b"))
                       .distinct(), "links")
    classes = rounds.pop()
    while rounds:
        named = classes.select(F.col("id").alias("class"), F.col("class").alias("whole"))
        classes = rounds.pop().join(named, "class", "left").select("id", F.coalesce("whole", "class").alias("class"))
    return stored(classes, "classes")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``class_id``, the smallest id of its class, and ``kept``.

    Two texts are near duplicates when a word alignment matches at least 0.8 of the longer one.

    1. Rows with the same words are one text from here on, held by the smallest id, however many there are.
    2. Each text gets 64 order MinHash sketches over shingles of three words.
    3. In each bucket of equal sketches the smallest id is compared with all others. A group of many near copies
       is one class after that, each row compared once. A bucket whose rows are all of one class is settled.
    4. In the others, rows of different classes are compared. Where they are many, they mostly have one common
       passage and nothing else. A bound on the words that two texts have in common, one matrix product for many
       pairs, then tells which of them must be aligned. No pair that shares a bucket is left out.
    5. Links join into classes.

    A null or blank text is like no other text but the same. A row with a null id is a class of its own. Rows
    that repeat an id and the words share their verdict. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    sketched = stored(rows.mapInArrow(
        _sketched, f"id {kind}, words_digest binary, n_words long, words binary, sketches array<long>"), "sketches")
    texts = stored(sketched.groupBy("words_digest").agg(F.min("id").alias("text_id"), F.count(F.lit(1)).alias("n")),
                   "distinct_texts")
    several = texts.where("n > 1 and text_id is not null").select("words_digest", "text_id")
    named = sketched.select("id", "words_digest", "n_words").join(several, "words_digest", "left") \
        .select("id", "n_words", F.when(F.col("id").isNotNull(), F.coalesce("text_id", "id")).alias("text_id"))
    named = stored(named, "text_ids")
    first = named.where("id = text_id and n_words > 0").select("id").distinct()
    distinct = sketched.select("id", "n_words", "sketches").dropDuplicates(["id"]).join(first, "id")
    buckets = distinct.select("id", "n_words", F.posexplode("sketches").alias("turn", "sketch"))
    members = _crowded(buckets.select(F.xxhash64("turn", "sketch").alias("bucket"), "id", "n_words"))
    words = stored(sketched.select("id", "words").join(members.select("id").distinct(), "id")
                   .dropDuplicates(["id"]), "bucket_words")

    if members.isEmpty():
        return named.select(F.col("id").alias(id_col), F.col("text_id").alias("class_id"),
                            F.col("id").eqNullSafe(F.col("text_id")).alias("kept"))
    leaders = stored(members.groupBy("bucket").agg(F.min(F.struct("id", "n_words")).alias("leader")), "bucket_leaders")
    led = members.join(leaders, "bucket").where("id > leader.id").select(
        "n_words", F.col("id").alias("a"), F.col("leader.id").alias("b"), F.col("leader.n_words").alias("b_words"))
    classes = connected(_near(led.where(_similar_length()), words))
    members = _unsettled(members, classes)
    full = stored(_full_buckets(members), "full_buckets")
    links = (classes.where("id != class").select(F.col("id").alias("a"), F.col("class").alias("b"))
             .union(_compare_classes(members.join(full, "bucket", "left_anti"), words))
             .union(_compare_groups(members.join(full, "bucket").drop("bucket").distinct(), words)))
    classes = stored(connected(links).withColumnRenamed("id", "text_id"), "text_classes")
    class_id = F.coalesce("class", "text_id")
    return named.join(classes, "text_id", "left").select(
        F.col("id").alias(id_col), class_id.alias("class_id"), F.col("id").eqNullSafe(class_id).alias("kept"))


def _crowded(buckets: DataFrame) -> DataFrame:
    """The rows (``bucket``, ``id``, ``n_words``) that are not alone in their bucket."""
    buckets = stored(buckets, "buckets")
    several = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return stored(buckets.join(stored(several, "crowded_buckets"), "bucket").select("bucket", "id", "n_words"), "open_buckets")


def _near(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) that are near duplicates, each once."""
    aligned = align_pairs(stored(pairs.select("a", "b").distinct(), "pairs"), words)
    return stored(aligned.where(F.col("similarity") >= SIMILARITY).select("a", "b"), "near_pairs")


def _similar_length() -> Column:
    return F.least("n_words", "b_words") >= SIMILARITY * F.greatest("n_words", "b_words")


def _unsettled(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """Bucket rows with their ``class``, where members of different classes still meet."""
    known = stored(rows.select("bucket", "id", "n_words").join(classes, "id", "left").withColumn("class", F.coalesce("class", "id")), "classed_buckets")
    mixed = known.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high").select("bucket")
    return stored(known.join(stored(mixed, "mixed_buckets"), "bucket"), "open_buckets")


def _full_buckets(rows: DataFrame) -> DataFrame:
    """Buckets with more than ``PARTNERS`` pairs of different classes for each of their rows.

    Their ``group`` is the class of their smallest id: texts with one passage in common fill many buckets, mostly
    with the same smallest ids, and shall meet once.
    """
    sizes = rows.groupBy("bucket", "class").agg(F.count(F.lit(1)).cast("double").alias("n"), F.min("id").alias("id")).groupBy("bucket").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") ** 2).alias("same"), F.min(F.struct("id", "class")).alias("first"))
    return sizes.where((F.col("n") ** 2 - F.col("same")) / 2 > PARTNERS * F.col("n")).select("bucket", F.col("first.class").alias("group"))


def _compare_classes(rows: DataFrame, words: DataFrame) -> DataFrame:
    """Links between members of one bucket, of similar length and different classes.

    Pairs are at most ``PARTNERS`` times the rows. A bucket may still be large, when nearly all its rows are of one
    class, so the smaller classes' rows are dealt to blocks, and meet the rows of all classes there.
    """
    sizes = stored(rows.groupBy("bucket", "class").agg(F.count(F.lit(1)).alias("n")), "bucket_classes")
    main = sizes.groupBy("bucket").agg(F.max(F.struct("n", "class")).alias("main"), F.ceil(F.sum("n") / BLOCK).cast("int").alias("blocks"))
    keyed = stored(rows.join(stored(main, "bucket_sizes"), "bucket"), "bucket_rows")
    few = keyed.where("class != main.class").select("bucket", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                                                    F.col("id").alias("b"), F.col("n_words").alias("b_words"), F.col("class").alias("b_class"))
    pairs = keyed.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")).join(few, ["bucket", "block"]).where(
        (F.col("class") != F.col("b_class")) & ((F.col("class") == F.col("main.class")) | (F.col("id") < F.col("b"))) & _similar_length())
    return _near(pairs.select(F.greatest("id", "b").alias("a"), F.least("id", "b").alias("b")), words)


def _compare_groups(rows: DataFrame, words: DataFrame) -> DataFrame:
    """Links between near duplicates of one group that join all its classes which belong together.

    Every two rows (``group``, ``id``, ``n_words``, ``class``) of different classes meet in one task, each task
    holding two blocks of a group. Rows of the largest class only meet those of others.
    """
    def blocks(n: Column, n_words: Column) -> Column:
        return F.ceil(F.greatest(n / GROUP_BLOCK, n_words / GROUP_WORDS)).cast("int")

    sizes = rows.groupBy("group", "class").agg(F.count(F.lit(1)).alias("n"), F.sum("n_words").alias("n_words"))
    sizes = sizes.groupBy("group").agg(F.max(F.struct("n", "class", "n_words")).alias("main"), F.sum("n").alias("n"), F.sum("n_words").alias("n_words"))
    sizes = stored(sizes.select("group", F.col("main.class").alias("main"), blocks(F.col("main.n"), F.col("main.n_words")).alias("many"),
                                blocks(F.col("n") - F.col("main.n"), F.col("n_words") - F.col("main.n_words")).alias("few")), "group_sizes")
    tasks = sizes.agg(F.sum(F.col("few") * (F.col("few") + 1) / 2 + F.col("few") * F.col("many"))).first()[0] or 0
    of_main, place = F.col("class") == F.col("main"), F.xxhash64("id")
    dealt = rows.join(sizes, "group").select(
        "group", "id", "class", F.when(of_main, F.col("few") + F.pmod(place, "many")).otherwise(F.pmod(place, "few")).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.when(of_main, F.col("few")).otherwise(F.col("few") + F.col("many")) - 1)).alias("other"))
    met = dealt.select("group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "id", "class")
    kind = rows.schema["id"].dataType.simpleString()
    return stored(met.join(words, "id").repartition(int(min(2 * tasks + 1, MOST_TASKS)), "group", "low", "high")
                  .groupBy("group", "low", "high").applyInArrow(_block_links, f"a {kind}, b {kind}"), "group_links")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with the smallest id of their near-duplicate class, with their columns as they were."""
    dropped = near_duplicates(docs, id_col, text_col).where(~F.col("kept")).select(F.col(id_col).alias("_id")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("_id"))
    return rows.join(stored(dropped, "near_duplicates"), "_id", "left_anti").select("row.*")
