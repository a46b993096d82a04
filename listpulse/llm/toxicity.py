"""Score text toxicity by matching clauses against a weighted grammar.

A lexicon maps each word to a class, and :mod:`listpulse.llm.abuse_grammar` weights each clause by its
class sequence. Logistic regression converts a text's clause weights into a score. Training on labelled
documents, in any language, adds insults to the lexicon and fits the regression coefficients.
"""

from __future__ import annotations

import heapq
import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listpulse.frames import create_literal_df
from listpulse.llm.abuse_grammar import (
    ABUSIVE_SYMBOLS,
    SEED_WORDS,
    Symbol,
    abuse_grammar,
)
from listpulse.llm.arrays import (
    lengths_to_bounds,
    concat_ranges,
    run_bounds,
    sorted_union,
    segment_sums,
)
from listpulse.llm.batches import chunked_udf, iter_chunks, lists, sanitize_text
from listpulse.llm.corpus import sample_labelled_documents
from listpulse.llm.transducers import Transducer
from listpulse.llm.words import WHITE_SPACE, Words, byte_mask
from listpulse.workspace import cleaning_up, materialize

_SEPARATORS = WHITE_SPACE + string.punctuation.replace("'", "").encode()
_CLAUSE_TERMINATORS = b".!?;\n"
_OPENING_QUOTE_PREFIXES = WHITE_SPACE + b"([{:=-"

# Unicode punctuation patterns and their ASCII replacements.
_PUNCTUATION_REPLACEMENTS = {
    "[“”„«»]": '"',
    "[‘’]": "'",
    "[…。！？]": ".",
    "[¿¡–—\u00a0]": " ",
}

# Untrained coefficients: the intercept, then one per column of ToxicityModel.evidence. With these, one targeted
# insult or two untargeted ones make a text likely toxic; a single untargeted insult does so only in a short text.
_PRIOR_COEFFICIENTS = (-5.0, 4.0, 6.0)
_PRIOR_STRENGTH = 1.0

# Sort key (-uncovered toxic documents, -all toxic documents, word), negated so that the best candidate sorts first.
_Rank = tuple[int, int, str]


def _build_seed_lexicon() -> dict[str, int]:
    return {
        word: int(symbol)
        for symbol, words in SEED_WORDS.items()
        for word in words.split()
    }


@dataclass(frozen=True)
class ToxicityModel:
    """A word-to-class lexicon, a grammar and logistic regression coefficients. Defaults to the untrained model."""

    lexicon: Mapping[str, int] = field(default_factory=_build_seed_lexicon)
    grammar: Transducer = field(default_factory=abuse_grammar)
    curve: tuple[float, ...] = _PRIOR_COEFFICIENTS

    def score(self, text: str = "text") -> Column:
        """Return the probability, from 0 to 1, that the text in the given column is toxic.

        The score depends only on the full, untruncated text, so identical texts get identical scores.
        Null or empty text gets the same score as any text with no matching clause.
        """
        return chunked_udf(lambda texts: pa.array(self.probability(texts)), "double")(
            sanitize_text(text)
        )

    def probability(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity probability of each text."""
        return _sigmoid(
            self.curve[0] + (self.evidence(texts) * self.curve[1:]).sum(axis=1)
        )

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return two features per text: the log of its total clause weight and the square root of its weight per word."""
        words, normalized_vocab = _split(texts)
        clause_ends = _find_boundaries(words, _CLAUSE_TERMINATORS)
        symbols, positions = _propagate_quotes(
            words, *self._symbols(words, normalized_vocab), clause_ends
        )
        clause_ids = sorted_union(
            np.searchsorted(clause_ends, positions[np.isin(symbols, ABUSIVE_SYMBOLS)])
        )
        starts = np.searchsorted(positions, clause_ends[clause_ids - 1])
        stops = np.searchsorted(positions, clause_ends[clause_ids])
        weights = self.grammar.path_weights(
            symbols[concat_ranges(starts, stops - starts)],
            lengths_to_bounds(stops - starts),
        )
        total_weights = segment_sums(
            weights, np.searchsorted(clause_ends[clause_ids], words.text_bounds)
        )
        return np.column_stack(
            [np.log1p(total_weights), np.sqrt(total_weights / (words.counts + 10))]
        )

    def _symbols(
        self, words: Words, normalized_vocab: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the classes and byte positions of all words and of any punctuation that is in the lexicon."""
        lexicon_indices = pc.index_in(
            normalized_vocab, pa.array(list(self.lexicon), pa.string())
        )
        vocab_classes = (
            pa.array(list(self.lexicon.values()), pa.uint8())
            .take(lexicon_indices)
            .fill_null(0)
            .to_numpy()
        )
        known_punct = bytes(
            separator for separator in _SEPARATORS if chr(separator) in self.lexicon
        )
        punct_positions = np.flatnonzero(byte_mask(words.data, known_punct))
        punct_classes = np.array(
            [self.lexicon.get(chr(byte), 0) for byte in range(128)]
        )[words.data[punct_positions]]
        insert_indices = np.searchsorted(words.starts, punct_positions)
        return np.insert(
            vocab_classes[words.codes], insert_indices, punct_classes
        ), np.insert(words.starts, insert_indices, punct_positions)


@dataclass(frozen=True)
class InductionConfig:
    """Settings for learning insults from labelled documents (lexicon induction).

    Attributes:
        max_rows: maximum number of labelled documents to train on.
        min_documents: minimum number of toxic documents that a new insult must occur in.
        min_precision: minimum fraction of the documents containing the word that must be toxic.
        max_candidates: number of candidate words evaluated per page. Does not affect the result.
        witnesses: number of distinct insults a toxic document must contain to count as covered.
        min_explained: minimum number of uncovered documents that a new insult must occur in.
    """

    max_rows: int = 50_000
    min_documents: int = 4
    min_precision: float = 0.7
    max_candidates: int = 5_000
    witnesses: int = 4
    min_explained: int = 2

    def __post_init__(self) -> None:
        if self.max_candidates < 1:
            raise ValueError("max_candidates must be at least 1")


@cleaning_up()
def fit_toxicity(
    docs: DataFrame, labels: DataFrame, induction: InductionConfig = InductionConfig()
) -> ToxicityModel:
    """Train a model on a bounded sample of the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Null ids and labels are ignored, and texts are deduplicated per label. Returns the untrained model
    if there are no labelled documents.
    """
    labelled = sample_labelled_documents(
        docs, labels, "toxic", induction.max_rows
    ).drop("doc_id")
    sample = materialize(labelled.dropDuplicates(["text_key", "label"]), "labelled")
    model = ToxicityModel()
    insults = _select_covering_words(
        sample, _find_candidate_words(sample, model.lexicon, induction), induction
    )
    model = replace(
        model, lexicon={**model.lexicon, **dict.fromkeys(insults, int(Symbol.INSULT))}
    )

    def extract_features(texts: pa.Array) -> pa.Array:
        return lists(model.evidence(texts).ravel(), 2 * np.arange(len(texts) + 1))

    feature_table = _collect_sample(
        sample,
        chunked_udf(extract_features, "array<double>")("text"),
        induction.max_rows,
    )
    features = (
        feature_table["values"].combine_chunks().flatten().to_numpy().reshape(-1, 2)
    )
    return replace(
        model,
        curve=_fit_logistic_regression(features, feature_table["label"].to_numpy()),
    )


def _split(texts: pa.Array) -> tuple[Words, pa.Array]:
    """Tokenize the texts. Return the words and their vocabulary, normalized for lexicon lookup."""
    if pc.any(
        pc.match_substring_regex(texts, "|".join(_PUNCTUATION_REPLACEMENTS))
    ).as_py():
        for pattern, replacement in _PUNCTUATION_REPLACEMENTS.items():
            texts = pc.replace_substring_regex(texts, pattern, replacement)
    words = Words(texts, _SEPARATORS)
    return words, pc.utf8_lower(pc.ascii_trim(words.vocabulary, "'"))


def _find_boundaries(words: Words, delimiters: bytes) -> np.ndarray:
    """Return the byte positions of the delimiters, plus the positions just before and after each text."""
    return sorted_union(
        np.flatnonzero(byte_mask(words.data, delimiters)), words.text_bounds - 1
    )


def _propagate_quotes(
    words: Words, symbols: np.ndarray, positions: np.ndarray, clause_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop unpaired quotes, and insert an opening quote before each clause that starts inside a quotation.

    The grammar resets at every clause, so it would otherwise mistake a closing quote for an opening one.
    """
    quote_indices = np.flatnonzero(symbols == Symbol.QUOTE)
    paired_indices = _find_paired_quotes(words, positions[quote_indices])
    quoted_ends = clause_ends[
        np.searchsorted(positions[quote_indices[paired_indices]], clause_ends) % 2 == 1
    ]
    symbols, positions = (
        np.delete(values, np.delete(quote_indices, paired_indices))
        for values in (symbols, positions)
    )
    insert_indices = np.searchsorted(positions, quoted_ends)
    return np.insert(symbols, insert_indices, Symbol.QUOTE), np.insert(
        positions, insert_indices, quoted_ends
    )


def _find_paired_quotes(words: Words, quote_positions: np.ndarray) -> np.ndarray:
    """Return the indices of paired quotes: a valid opening quote and, if it is a valid closing quote, the next on its line."""
    line_ids = np.searchsorted(_find_boundaries(words, b"\n"), quote_positions)
    can_open = byte_mask(words.data[quote_positions - 1], _OPENING_QUOTE_PREFIXES)
    can_close = byte_mask(words.data[quote_positions + 1], _SEPARATORS)
    opening_indices = np.flatnonzero(
        can_open[:-1] & can_close[1:] & (line_ids[:-1] == line_ids[1:])
    )
    # A quote surrounded by spaces can open or close, so treat every second one in a run of opening quotes as closing.
    run_lengths = np.diff(run_bounds(opening_indices - np.arange(len(opening_indices))))
    opening_indices = opening_indices[
        concat_ranges(np.zeros_like(run_lengths), run_lengths) % 2 == 0
    ]
    return sorted_union(opening_indices, opening_indices + 1)


def _distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the text ids and word ids of all distinct (text, word) pairs, and the vocabulary that the word ids index."""
    words, normalized_vocab = _split(texts)
    encoded_vocab = normalized_vocab.dictionary_encode()
    pairs = sorted_union(
        words.text_numbers() << 32 | encoded_vocab.indices.to_numpy()[words.codes]
    )
    return *np.divmod(pairs, 1 << 32), encoded_vocab.dictionary


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text", 4 << 20):
        text_ids, word_ids, vocabulary = _distinct_words(chunk["text"])
        toxic_counts = np.bincount(
            word_ids[chunk["label"].to_numpy()[text_ids] == 1],
            minlength=len(vocabulary),
        )
        yield pa.record_batch(
            {
                "word": vocabulary,
                "toxic": toxic_counts,
                "documents": np.bincount(word_ids),
            }
        )


def _aggregate_word_counts(sample: DataFrame) -> DataFrame:
    partial_counts = sample.mapInArrow(
        _count_document_frequencies, "word string, toxic long, documents long"
    )
    return partial_counts.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("documents").alias("documents")
    )


def _find_candidate_words(
    sample: DataFrame, lexicon: Mapping[str, int], induction: InductionConfig
) -> DataFrame:
    """Return the words that occur predominantly in toxic documents, excluding those with another role in the grammar."""
    reserved_words = [
        word
        for word, symbol in lexicon.items()
        if symbol not in (Symbol.INSULT, Symbol.RUDE)
    ]
    toxic_count = F.col("toxic")
    meets_thresholds = (toxic_count >= induction.min_documents) & (
        toxic_count >= induction.min_precision * F.col("documents")
    )
    candidates = _aggregate_word_counts(sample).filter(
        meets_thresholds & ~F.col("word").isin(reserved_words)
    )
    return materialize(candidates.select("word", "toxic"), "candidates")


def _select_covering_words(
    sample: DataFrame, candidates: DataFrame, induction: InductionConfig
) -> list[str]:
    """Select the candidates that occur in the most uncovered toxic documents (greedy set multicover).

    This excludes harmless rare words that only co-occur with a toxic text and its near-duplicates. The top
    candidates are fetched one page at a time. Once a word outside the page could be the next pick, all gains
    are recomputed over the uncovered documents, so the result is the same as with a single page of all candidates.
    """
    spark = sample.sparkSession
    toxic_docs = sample.filter(F.col("label") == 1)
    uncovered_docs = toxic_docs
    gains = candidates.withColumn("gain", F.col("toxic"))
    deficit_by_key, selected = {}, []
    while True:
        ranked = gains.filter(F.col("gain") >= induction.min_explained).orderBy(
            F.desc("gain"), F.desc("toxic"), "word"
        )
        page = [
            (-row.gain, -row.toxic, row.word)
            for row in ranked.take(induction.max_candidates + 1)
        ]
        cutoff = page.pop() if len(page) > induction.max_candidates else None
        text_keys, inverted_index = _build_inverted_index(
            uncovered_docs, [word for *_, word in page], induction.max_rows
        )
        deficits = np.array(
            [deficit_by_key.get(key, induction.witnesses) for key in text_keys],
            np.int64,
        )
        selected += _select_from_page(
            page, cutoff, inverted_index, deficits, induction.min_explained
        )
        if cutoff is None:
            return selected

        deficit_by_key = {
            key: deficit
            for key, deficit in zip(text_keys, deficits, strict=True)
            if deficit > 0
        }
        uncovered_keys = create_literal_df(spark, zip(deficit_by_key), "text_key long")
        uncovered_docs = toxic_docs.join(
            F.broadcast(uncovered_keys), "text_key", "left_semi"
        )
        updated_gains = _aggregate_word_counts(uncovered_docs).select(
            "word", F.col("toxic").alias("gain")
        )
        remaining_candidates = candidates.join(
            create_literal_df(spark, zip(selected), "word string"), "word", "left_anti"
        )
        gains = remaining_candidates.join(updated_gains, "word", "left").fillna(
            0, "gain"
        )


def _build_inverted_index(
    sample: DataFrame, words: list[str], max_rows: int
) -> tuple[list[int], dict[str, np.ndarray]]:
    """Return the text keys and a mapping from each word to the indices of the texts that contain it."""

    def find_word_indices(texts: pa.Array) -> pa.Array:
        text_ids, vocab_ids, vocabulary = _distinct_words(texts)
        indices = (
            pc.index_in(vocabulary, pa.array(words, pa.string()))
            .fill_null(-1)
            .to_numpy()[vocab_ids]
        )
        return lists(
            indices[indices >= 0],
            np.searchsorted(text_ids[indices >= 0], np.arange(len(texts) + 1)),
        )

    table = _collect_sample(
        sample, chunked_udf(find_word_indices, "array<int>")("text"), max_rows
    )
    forward_index = table["values"].combine_chunks()
    word_indices = forward_index.flatten().to_numpy()
    text_ids_by_word = pc.list_parent_indices(forward_index).to_numpy()[
        np.argsort(word_indices, kind="stable")
    ]
    posting_lists = np.split(
        text_ids_by_word, np.bincount(word_indices, minlength=len(words)).cumsum()
    )[:-1]
    return table["text_key"].to_pylist(), dict(zip(words, posting_lists, strict=True))


def _select_from_page(
    page: list[_Rank],
    cutoff: _Rank | None,
    inverted_index: Mapping[str, np.ndarray],
    deficits: np.ndarray,
    min_gain: int,
) -> list[str]:
    """Run lazy greedy selection while the page's best word outranks ``cutoff``, decrementing coverage ``deficits`` in place."""
    heap, selected = sorted(page), []
    while heap and -heap[0][0] >= min_gain and (cutoff is None or heap[0] < cutoff):
        neg_cached_gain, neg_frequency, word = heapq.heappop(heap)
        gain = np.count_nonzero(deficits[inverted_index[word]] > 0)
        if gain < -neg_cached_gain:
            heapq.heappush(heap, (-gain, neg_frequency, word))
        else:
            deficits[inverted_index[word]] -= 1
            selected.append(word)
    return selected


def _collect_sample(sample: DataFrame, values: Column, max_rows: int) -> pa.Table:
    projected = sample.select("text_key", "label", values.alias("values"))
    return projected.distinct().orderBy("text_key", "label").limit(max_rows).toArrow()


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression using damped Newton steps, with a Gaussian prior centred on the untrained coefficients."""
    design_matrix = np.column_stack([np.ones(len(labels)), features])
    prior = np.array(_PRIOR_COEFFICIENTS)
    coefficients = prior.copy()
    for _ in range(100):
        probabilities = _sigmoid(design_matrix @ coefficients)
        gradient = design_matrix.T @ (probabilities - labels) + _PRIOR_STRENGTH * (
            coefficients - prior
        )
        hessian = design_matrix.T * (
            probabilities * (1 - probabilities)
        ) @ design_matrix + _PRIOR_STRENGTH * np.eye(len(coefficients))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, np.linalg.norm(step))
        if np.linalg.norm(step) < 1e-8:
            break
    return tuple(coefficients.tolist())


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
