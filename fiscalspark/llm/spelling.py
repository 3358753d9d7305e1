"""Groups of spelling variants: rare words that are one letter away from a frequent one.

Two words are near if one letter was inserted, deleted or replaced.  Such words
share their first or their second half, so every word is sent to the words it
shares a half with.  There, words are arranged in a trie by how often they have
each group of letters, one group after the other.  One edit adds at most one
letter and takes away at most one, so the search goes down the trie depth first
with a surplus and a deficit of one letter each to spend.  Words in the leaves
it reaches are compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalspark.session import written_once

#: Letters whose code points agree in the last five bits form one group.
LETTER_GROUPS = 32
LEAF_WORDS = 32
#: Pairs compared, and words counted, at once.
BLOCK_PAIRS = 500_000
BLOCK_WORDS = 500_000
BUCKET_WORDS = 200_000


# Words of a corpus -------------------------------------------------------------------------

def lower_ascii(word: str) -> str:
    return word.encode().lower().decode()


def word_counts(docs: DataFrame, text_col: str, min_length: int) -> DataFrame:
    """``(word, n)`` over all texts; each task adds up its own counts before they are shuffled."""
    runs = re.compile(f"[A-Za-zÀ-ÿ]{{{min_length},}}")

    def counted(found: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(map(lower_ascii, found), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(runs.findall(text.as_py() or ""))
                if len(found) >= BLOCK_WORDS:
                    yield counted(found)
                    found.clear()
        yield counted(found)

    return docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


# Near words of one bucket --------------------------------------------------------------------

def letters_of(words: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Code points of each word, filled up with 0, and the words' lengths."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.zeros((len(words), width), np.uint8)
    letters[np.arange(width) < sizes[:, None]] = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    return letters, sizes


def group_counts(letters: np.ndarray) -> np.ndarray:
    """How often each word has each group of letters; the groups that tell words apart best come first."""
    word, place = np.nonzero(letters)
    cells = word * LETTER_GROUPS + letters[word, place] % LETTER_GROUPS
    counts = np.bincount(cells, minlength=len(letters) * LETTER_GROUPS).reshape(-1, LETTER_GROUPS)
    return counts[:, np.argsort(-counts.var(axis=0), kind="stable")]


def trie_leaves(counts: np.ndarray, start: int, end: int, asking: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """``(start, end, words asking)`` of each leaf that near words can be in, depth first.

    Words ``start`` to ``end`` are in order of their counts, so each node of the
    trie is a range of them.
    """
    none = np.zeros(len(asking), bool)
    nodes = [(start, end, 0, asking, none, none)]
    while nodes:
        start, end, level, asking, surplus, deficit = nodes.pop()
        if end - start <= LEAF_WORDS or level == LETTER_GROUPS:
            yield start, end, asking
            continue
        here, own = counts[start:end, level], counts[asking, level]
        edges = [0, *(np.flatnonzero(np.diff(here)) + 1), end - start]
        for a, b in zip(edges, edges[1:]):
            more, less = own + 1 == here[a], own - 1 == here[a]
            still = np.flatnonzero((own == here[a]) | more & ~surplus | less & ~deficit)
            if len(still):
                nodes.append((start + a, start + b, level + 1, asking[still], (surplus | more)[still], (deficit | less)[still]))


def pairs_in(start: int, end: int, asking: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.repeat(asking, end - start), np.tile(np.arange(start, end), len(asking))


def one_edit_apart(letters: np.ndarray, sizes: np.ndarray, second_half: np.ndarray, length: int,
                   a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs are near; ``a`` has ``length`` letters, ``b`` as many or one more.

    Words that share both halves meet twice.  Such a pair only counts where
    they meet by their first half.
    """
    one, other = letters[a, :length], letters[b]
    front = np.argmin(np.pad(one == other[:, :length], ((0, 0), (0, 1))), axis=1)
    longer = sizes[b] > length
    back = np.where(longer[:, None], other[:, 1:], other[:, :length]) == one
    same_end = np.argmin(np.pad(back[:, ::-1], ((0, 0), (0, 1))), axis=1)
    near = np.where(longer, front + same_end >= length, front + same_end == length - 1)
    return near & ((front >= length // 2) != second_half[a])


def near_pairs(words: list[str], second_half: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of near words among ``words``, each pair once.

    All words have ``length`` letters or one more.  Each meets those that share
    its first half, or where ``second_half`` is set, its second one.
    """
    letters, sizes = letters_of(words, length + 1)
    cut = length // 2
    ends = np.where((sizes > length)[:, None], letters[:, cut + 1:], letters[:, cut:length])
    half = np.where(second_half[:, None], ends, np.pad(letters[:, :cut], ((0, 0), (0, length - 2 * cut))))
    # Halves are told apart by a digest; words that meet by chance aren't near, or are sorted out as pairs that meet twice.
    factors = np.random.default_rng(0).integers(1, 2**63, half.shape[1] + 1, dtype=np.uint64) | np.uint64(1)
    digest = (np.column_stack([second_half, half]).astype(np.uint64) * factors).sum(axis=1, dtype=np.uint64)
    counts = group_counts(letters)
    order = np.lexsort([*counts.T[::-1], digest])
    letters, sizes, second_half, counts, digest = (x[order] for x in (letters, sizes, second_half, counts, digest))
    edges = np.flatnonzero(np.diff(digest)) + 1
    starts, ends = np.append(0, edges), np.append(edges, len(words))

    def checked(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        a, b = (np.concatenate(x) for x in zip(*found))
        distinct = (sizes[b] > length) | (a < b)  # words of equal length ask for each other
        a, b = a[distinct], b[distinct]
        near = one_edit_apart(letters, sizes, second_half, length, a, b)
        return order[a[near]], order[b[near]]

    pending, waiting = [], 0
    for start, end in zip(starts, ends):
        asking = start + np.flatnonzero(sizes[start:end] == length)
        if end - start < 2 or not len(asking):
            continue
        for a, b, near_by in trie_leaves(counts, start, end, asking):
            at_once = max(1, BLOCK_PAIRS // (b - a))
            for at in range(0, len(near_by), at_once):
                pending.append(pairs_in(a, b, near_by[at:at + at_once]))
                waiting += len(pending[-1][0])
                if waiting >= BLOCK_PAIRS:
                    yield checked(pending)
                    pending, waiting = [], 0
    if pending:
        yield checked(pending)


def near_words_of_bucket(table: pa.Table) -> pa.Table:
    """``(word, near, near_n)``, each pair both ways, from one bucket of words of two lengths."""
    words, n = table["word"].to_pylist(), table["n"].to_numpy()
    pairs = list(near_pairs(words, table["second_half"].to_numpy(), table["shorter"][0].as_py()))
    a, b = (np.concatenate([np.empty(0, np.int64), *x]) for x in (zip(*pairs) if pairs else [(), ()]))
    one, other = np.append(a, b), np.append(b, a)
    return pa.table({"word": table["word"].take(one), "near": table["word"].take(other), "near_n": n[other]})


# Spark side ----------------------------------------------------------------------------------

def near_words(words: DataFrame, min_length: int) -> DataFrame:
    """``(word, near, near_n)`` for all near words of ``words(word, n)``, each pair both ways.

    A word enters under both halves, once for the words as long as itself and
    longer ones, and once for shorter ones.
    """
    size = F.length("word")

    def places(shorter):
        cut = F.floor(shorter / 2).cast("int")
        halves = [F.substring("word", F.lit(1), cut), F.substring("word", size - shorter + cut + 1, shorter)]
        return [F.struct(shorter.alias("shorter"), F.lit(i == 1).alias("second_half"), half.alias("half")) for i, half in enumerate(halves)]

    entries = words.select("word", "n", F.inline(F.array(*places(size), *places(size - 1)))).where(F.col("shorter") >= min_length)
    buckets = 4 * words.count() // BUCKET_WORDS + 1
    bucket = F.pmod(F.xxhash64("second_half", "half"), F.lit(buckets)).alias("bucket")
    return (entries.select("word", "n", "shorter", "second_half", bucket).groupBy("shorter", "bucket")
            .applyInArrow(near_words_of_bucket, "word string, near string, near_n long"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the chain ends that leads from each word to its form, and on to that one's form.

    Each step doubles the part of the chain that is behind a word.  A form is
    always more frequent than its word, so chains end.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = written_once(roots.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")


def spelling_variants(docs: DataFrame, text_col: str = "text", min_length: int = 7, min_count: int = 2,
                      times_as_frequent: int = 10) -> DataFrame:
    """The words of a corpus, each with the more frequent word it is probably a variant of.

    Words are runs of Latin letters (A to Z without accents, and U+00C0 to
    U+00FF) with A to Z lower-cased, of at least ``min_length`` letters and
    ``min_count`` occurrences.  A word's ``form`` is the most frequent of its
    near words (of equals the first in code-point order), if that is at least
    ``times_as_frequent`` times as frequent as the word itself, else null.
    ``root`` is the end of the chain of forms, or the word itself.

    Returns ``(word, form, root, n, n_near, form_n)``, one row per word.  Null
    and empty texts have no words; repeated rows count each time.
    """
    words = written_once(word_counts(docs, text_col, min_length).where(F.col("n") >= min_count))
    nears = near_words(words, min_length).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min_by("near", F.struct(-F.col("near_n"), "near")).alias("form"), F.max("near_n").alias("form_n"))
    frequent = F.col("form_n") >= times_as_frequent * F.col("n")
    found = written_once(words.join(nears, "word", "left").select(
        "word", F.when(frequent, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("form_n")).alias("form_n")))
    return found.join(last_forms(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
