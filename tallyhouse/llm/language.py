"""Language identification that labels the spans of mixed-language text."""

from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.llm.columns import expand_struct
from tallyhouse.llm.sampling import SampleLimits, collect_texts, downsample
from tallyhouse.llm.viterbi import viterbi_decode
from tallyhouse.llm.workers import iter_text_chunks, run_starts, apply_text_udf

UNDETERMINED = "und"
# Unicode ranges for each script. Letters outside these ranges share one catch-all script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0x20000, 0x323AF)],
}
NUM_SCRIPTS = len(SCRIPT_RANGES) + 2
# A language is a candidate for a word if over this fraction of its training letters are in the word's script.
MIN_SCRIPT_SHARE = 0.01
EXCLUDED_LOG_PROB = -1e4
FEATURE_BITS = 17
# Smooth each language's n-gram distribution with the all-language distribution to limit any one n-gram's influence.
SMOOTHING = 0.05
RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start: bigint, end: bigint, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-probabilities of hashed n-grams, and the scripts each language uses."""

    languages: list[str]
    log_probabilities: np.ndarray
    uses_script: np.ndarray


def fit_language_model(
    docs: DataFrame, limits: SampleLimits = SampleLimits(4_000, 8 * 2**20)
) -> LanguageModel:
    """Fit letter, trigram and script frequencies on documents with a `lang` label, downsampled to `limits`."""
    labelled_df = docs.select("doc_id", "text", col("lang").alias("label"))
    texts_by_lang = collect_texts(*downsample(labelled_df, limits), limits)
    ngram_counts = np.zeros((len(texts_by_lang), 2**FEATURE_BITS))
    script_counts = np.zeros((len(texts_by_lang), NUM_SCRIPTS))
    for lang_id, texts in enumerate(texts_by_lang.values()):
        for words in map(_WordFeatures, iter_text_chunks(pa.array(texts, pa.string()))):
            ngram_counts[lang_id] += np.bincount(
                np.concatenate(words.features), minlength=2**FEATURE_BITS
            )
            script_counts[lang_id] += np.bincount(
                words.scripts, words.lengths, NUM_SCRIPTS
            )

    ngram_probs = ngram_counts / np.maximum(1, ngram_counts.sum(axis=1, keepdims=True))
    background_probs = ngram_probs.sum(axis=0) / max(1, len(ngram_probs)) + 1 / max(
        1, ngram_counts.sum()
    )
    uses_script = script_counts > MIN_SCRIPT_SHARE * script_counts.sum(
        axis=1, keepdims=True
    )
    uses_script[:, ~uses_script.any(axis=0)] = True
    return LanguageModel(
        list(texts_by_lang),
        np.log(ngram_probs / background_probs + SMOOTHING).astype(np.float32),
        uses_script,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 25.0
) -> DataFrame:
    """Add single-language `spans`, `lang_pred` (the language covering the most letters) and a `score` from 0 to 1.

    A word is a run of letters in one script, and that script restricts its candidate languages. Viterbi decoding
    then finds the labels that maximise the sum of word scores, minus `switch_penalty` for each language switch.
    Span offsets are in code points, with exclusive ends. The score is the predicted language's fraction of the
    letters, times the model's confidence in its words. Ties go to the language that sorts first.

    Null texts and texts without letters get `und`, score 0 and no spans, as do all texts if the model has no
    languages. For a script that no language uses, all languages are candidates. Texts are never truncated, and
    duplicate rows get identical results. Other columns pass through unless they share a name with one of the three
    output columns. Empty input returns no rows.
    """
    return expand_struct(
        docs,
        apply_text_udf(
            docs.sparkSession,
            partial(_identify_batch, model, switch_penalty),
            RESULT_SCHEMA,
        ),
    )


class _WordFeatures:
    """The words in a batch of texts, with a hashed unigram and a hashed centred trigram for each letter."""

    def __init__(self, texts: pa.Array):
        strings = texts.to_numpy(zero_copy_only=False)
        text_starts = np.cumsum([1, *(len(text) + 1 for text in strings)])
        code_points = np.frombuffer(
            " ".join(["", *strings, ""]).encode("utf-32-le"), np.int32
        )
        script_table, lowercase_table = _build_letter_tables()
        script_ids = script_table.take(code_points)
        letters = lowercase_table.take(code_points)

        run_offsets = run_starts(script_ids)
        word_runs = np.flatnonzero(script_ids[run_offsets])
        word_starts = run_offsets[word_runs]
        self.lengths = run_offsets[word_runs + 1] - word_starts
        self.scripts = script_ids[word_starts]
        self.bounds = np.searchsorted(word_starts, text_starts)
        self.texts = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        self.starts = word_starts - text_starts[self.texts]

        is_letter = script_ids[1:-1] > 0
        trigrams = _hash_codes(_hash_codes(letters[:-2]) + letters[1:-1]) + letters[2:]
        self.features = [
            _hash_codes(codes[is_letter]) >> (32 - FEATURE_BITS)
            for codes in (letters[1:-1], trigrams)
        ]

    def scores(self, model: LanguageModel) -> np.ndarray:
        """Return a log-probability matrix with one row per word and one column per language."""
        word_offsets = np.cumsum(self.lengths) - self.lengths
        unigrams, trigrams = (codes.astype(np.intp) for codes in self.features)
        word_scores = [
            np.add.reduceat(table[unigrams] + table[trigrams], word_offsets)
            for table in model.log_probabilities
        ]
        script_penalties = np.where(model.uses_script.T, 0, EXCLUDED_LOG_PROB).astype(
            np.float32
        )
        return np.column_stack(word_scores) + script_penalties.take(
            self.scripts, axis=0
        )


def _identify_batch(
    model: LanguageModel, switch_penalty: float, texts: pa.Array
) -> list:
    words = _WordFeatures(texts)
    if not model.languages or not len(words.starts):
        return [[UNDETERMINED] * len(texts), [0.0] * len(texts), [[]] * len(texts)]
    lang_codes = pa.array([*model.languages, UNDETERMINED])
    num_langs = len(model.languages)
    scores = words.scores(model)
    labels = viterbi_decode(scores, words.bounds, switch_penalty)

    text_labels = words.texts * num_langs + labels
    letter_counts = np.bincount(
        text_labels, words.lengths, len(texts) * num_langs
    ).reshape(-1, num_langs)
    top_lang = letter_counts.argmax(axis=1)
    total_letters = letter_counts.sum(axis=1)
    is_top_lang = labels == top_lang[words.texts]
    log_likelihoods = np.column_stack(
        [
            np.bincount(words.texts, column * is_top_lang, len(texts))
            for column in scores.T
        ]
    )
    likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
    confidence = likelihoods[np.arange(len(texts)), top_lang] / likelihoods.sum(axis=1)

    first_words = run_starts(text_labels)
    last_words = np.append(first_words[1:], len(labels)) - 1
    columns = [
        words.starts[first_words],
        words.starts[last_words] + words.lengths[last_words],
        lang_codes.take(labels[first_words]),
    ]
    spans = pa.StructArray.from_arrays(columns, ["start", "end", "lang"])
    return [
        lang_codes.take(np.where(total_letters > 0, top_lang, num_langs)),
        confidence * letter_counts.max(axis=1) / np.maximum(1, total_letters),
        pa.ListArray.from_arrays(np.searchsorted(first_words, words.bounds), spans),
    ]


def _hash_codes(codes: np.ndarray) -> np.ndarray:
    return (codes + np.uint32(1)) * np.uint32(0x9E3779B1)


@cache
def _build_letter_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from code point to script id and to lowercase code point. Non-letters map to 0 in both."""
    characters = np.arange(0x110000, dtype=np.uint32).view("U1")
    is_letter = np.char.isalpha(characters)
    script_table = np.full(len(characters), NUM_SCRIPTS - 1, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=1):
        for first, last in ranges:
            script_table[first : last + 1] = script_id
    lowercase_table = np.zeros(len(characters), np.uint32)
    lowercase_table[is_letter] = [
        ord(letter.lower()[0]) for letter in characters[is_letter].tolist()
    ]
    return script_table * is_letter, lowercase_table
