"""Licence notice detection and classification by licence family.

Each paragraph is classified by logistic regression on its word n-grams. The `UNKNOWN` class covers
ordinary prose and licences outside the listed families. The model's confidence and the threshold
for that class are calibrated on held-out examples. Each prediction is then confirmed by comparing
the paragraph with the templates of the predicted family.
"""

import re
import tomllib
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from importlib import resources
from itertools import pairwise, product
from math import fsum
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_sort, coalesce, get, lit

from wharfline.llm.batches import (
    TokenisedTexts,
    map_texts,
    sorted_distinct,
    split_words,
)
from wharfline.llm.logistic import SparseFeatures, LogisticModel, softmax

UNKNOWN = "unknown"

MAX_NGRAM_SIZE = 3
REGULARISATION_STRENGTH = 1e-4
PARAGRAPHS_PER_BATCH = 1 << 15
# Every Nth example is held out from training and used for calibration.
HOLDOUT_INTERVAL = 4
_TEMPERATURES = np.geomspace(0.5, 4, 13)
_UNKNOWN_OFFSETS = np.linspace(-3, 3, 13)

_FINDING_FIELDS = {
    "start": pa.int32(),
    "end": pa.int32(),
    "family": pa.string(),
    "probability": pa.float64(),
    "similarity": pa.float64(),
    "confirmed": pa.bool_(),
}
_FINDINGS_SCHEMA = """array<struct<
    start:int, end:int, family:string, probability:double, similarity:double, confirmed:boolean>>"""


def load_standard_templates() -> dict:
    """Load templates for common licences. See ``data/license_templates.toml`` for the format."""
    file = resources.files(__package__) / "data" / "license_templates.toml"
    return tomllib.loads(file.read_text(encoding="utf-8"))


class LicenseClassifier:
    """A paragraph classifier trained on augmented licence templates.

    Args:
        templates: the templates for each family. Defaults to `load_standard_templates`.
        examples_per_family: the number of examples generated per family. The unknown class gets six
            times as many.
    """

    def __init__(
        self,
        templates: Mapping | None = None,
        examples_per_family: int = 160,
        seed: int = 0,
    ) -> None:
        templates = templates or load_standard_templates()
        known = {
            family: _tokenise_templates(
                spec.get("names", []), spec.get("texts", []), templates["phrases"]
            )
            for family, spec in templates["families"].items()
        }
        unknown = _tokenise_templates(
            templates["other_names"], templates["other_texts"], templates["phrases"]
        )
        self.families = [UNKNOWN, *known]
        self._templates = _compute_bigram_weights({**known, UNKNOWN: unknown})
        # Leave other licences' names out of the vocabulary, as unseen names will be at inference.
        token_lists = (
            words for groups in known.values() for group in groups for words in group
        )
        self._vocabulary = pa.array(sorted(set().union(*token_lists)))

        examples = list(
            _generate_examples(
                [unknown, *known.values()], examples_per_family, Random(seed)
            )
        )
        held_out = examples[::HOLDOUT_INTERVAL]
        del examples[::HOLDOUT_INTERVAL]
        self._model = LogisticModel.fit(
            *self._labelled(examples), len(self.families), REGULARISATION_STRENGTH
        )
        features, labels = self._labelled(held_out)
        logits = self._model.logits(features)

        def log_loss(calibration: tuple[float, float]) -> float:
            return -np.log(
                _calibrate_probabilities(logits, *calibration)[
                    np.arange(len(labels)), labels
                ]
            ).mean()

        self._calibration = min(product(_TEMPERATURES, _UNKNOWN_OFFSETS), key=log_loss)

    def probabilities(self, paragraphs: pa.Array) -> np.ndarray:
        """Return each paragraph's calibrated class probabilities, in the order of `families`."""
        return _calibrate_probabilities(
            self._model.logits(self._features(paragraphs)), *self._calibration
        )

    def predictions(
        self, paragraphs: pa.Array, max_unknown: float
    ) -> Iterator[tuple[int, str, float]]:
        """Yield (index, most likely family, probability) for each paragraph that is not unknown."""
        for start in range(0, len(paragraphs), PARAGRAPHS_PER_BATCH):
            probabilities = self.probabilities(
                paragraphs.slice(start, PARAGRAPHS_PER_BATCH)
            )
            for i in np.flatnonzero(probabilities[:, 0] < max_unknown):
                best_class = 1 + probabilities[i, 1:].argmax()
                yield start + i, self.families[best_class], probabilities[i, best_class]

    def similarity(self, paragraph: str, family: str) -> float:
        """Return the paragraph's coverage of the family's best-matching template, from 0 to 1.

        Coverage is measured on word bigrams. Bigrams shared by more families have lower weights.
        """
        bigrams = set(pairwise(_tokenise(paragraph)))
        return max(
            fsum(weights[bigram] for bigram in bigrams & weights.keys())
            / fsum(weights.values())
            for weights in self._templates[family]
        )

    def _labelled(
        self, examples: Sequence[tuple[str, int]]
    ) -> tuple[SparseFeatures, np.ndarray]:
        texts, labels = zip(*examples)
        return self._features(pa.array(texts)), np.array(labels)

    def _features(self, paragraphs: pa.Array) -> SparseFeatures:
        """Extract binary n-gram features.

        Out-of-vocabulary words are ignored, so they do not dilute a notice embedded among them.
        """
        vocabulary, token_ids, text_indices = _words(paragraphs)
        vocab_indices = pc.index_in(vocabulary, self._vocabulary.cast(vocabulary.type))
        word_ids = (vocab_indices.fill_null(-1).to_numpy().astype(np.int64) + 1)[
            token_ids
        ]
        base = len(self._vocabulary) + 1
        can_extend = np.append(
            (word_ids[1:] > 0) & (text_indices[1:] == text_indices[:-1]), False
        )
        ends = np.flatnonzero(word_ids)
        ngrams, cell_ids = word_ids[ends], []
        for _ in range(MAX_NGRAM_SIZE):
            cell_ids.append(text_indices[ends] * base**MAX_NGRAM_SIZE + ngrams)
            ngrams = ngrams[can_extend[ends]]
            ends = ends[can_extend[ends]] + 1
            ngrams = ngrams * base + word_ids[ends]
        rows, columns = np.divmod(
            sorted_distinct(np.concatenate(cell_ids)), base**MAX_NGRAM_SIZE
        )
        return SparseFeatures(len(paragraphs), rows, columns, np.ones(len(rows)))


def scan_licenses(
    documents: DataFrame,
    classifier: LicenseClassifier,
    max_unknown: float = 0.5,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Classify the paragraphs of each ``text``, one row per input row, including duplicates.

    A paragraph ends at a blank line or at a line that ends a sentence, so hard-wrapped notices stay
    intact. A null or empty text has no findings. Other columns are ignored, and empty input returns
    no rows. No shuffle is required.

    Args:
        max_unknown: a paragraph is a finding if its unknown-class probability is below this value.
        min_similarity: the minimum template similarity required to confirm a finding.

    Returns:
        ``doc_id``; ``license``, the family of the first confirmed finding, or `UNKNOWN`;
        ``families``, all confirmed families in alphabetical order; and ``findings``, each with
        zero-based ``start`` and ``end`` character offsets, ``family``, ``probability``,
        ``similarity`` and a ``confirmed`` flag.
    """
    find = partial(_find_notices, classifier, max_unknown, min_similarity)
    confirmed_families = F.filter("findings", lambda finding: finding["confirmed"])[
        "family"
    ]
    return documents.select(
        "doc_id", map_texts(find, _FINDINGS_SCHEMA, "text").alias("findings")
    ).select(
        "doc_id",
        coalesce(get(confirmed_families, 0), lit(UNKNOWN)).alias("license"),
        array_sort(array_distinct(confirmed_families)).alias("families"),
        "findings",
    )


def _find_notices(
    classifier: LicenseClassifier,
    max_unknown: float,
    min_similarity: float,
    texts: pa.Array,
) -> pa.Array:
    # Replace paragraph-ending line feeds with form feeds, which preserves character offsets.
    delimited = pc.replace_substring_regex(
        texts.fill_null(""), r"([.!?\n][ \r]*)\n", "\\1\f"
    )
    splits = pc.split_pattern(delimited, "\f")
    paragraphs = splits.flatten()
    text_indices = pc.list_parent_indices(splits).to_numpy()
    lengths = pc.utf8_length(paragraphs).to_numpy().astype(np.int64)
    starts = np.cumsum(lengths + 1) - lengths - 1
    starts -= starts[splits.offsets.to_numpy()[text_indices]]
    findings = [[] for _ in range(len(texts))]
    for i, family, probability in classifier.predictions(paragraphs, max_unknown):
        similarity = classifier.similarity(paragraphs[i].as_py(), family)
        prediction = (family, probability, similarity, similarity >= min_similarity)
        findings[text_indices[i]].append(
            (starts[i], starts[i] + lengths[i], *prediction)
        )
    return pa.array(findings, pa.list_(pa.struct(_FINDING_FIELDS)))


def _calibrate_probabilities(
    logits: np.ndarray, temperature: float, unknown_offset: float
) -> np.ndarray:
    scaled = logits / temperature
    scaled[:, 0] += unknown_offset
    return softmax(scaled)


def _words(texts: pa.Array) -> TokenisedTexts:
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pN ]+", " ")
    )


def _tokenise(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def _tokenise_templates(
    names: list[str], texts: list[str], phrases: list[str]
) -> list[list[list[str]]]:
    """Tokenise a family's templates, returning one group of variants per name and per text."""
    name_variants = ([phrase.format(name) for phrase in phrases] for name in names)
    return [
        list(map(_tokenise, group))
        for group in (*name_variants, *([text] for text in texts))
    ]


def _compute_bigram_weights(
    templates: Mapping[str, list],
) -> dict[str, list[dict[tuple, float]]]:
    """Weight each template's bigrams by the inverse square root of how many families use them."""
    family_bigrams = {
        family: [
            set(pairwise(words))
            for group in groups
            for words in group
            if len(words) > 1
        ]
        for family, groups in templates.items()
    }
    counts = Counter(
        bigram for sets in family_bigrams.values() for bigram in set().union(*sets)
    )
    return {
        family: [
            {bigram: counts[bigram] ** -0.5 for bigram in bigrams} for bigrams in sets
        ]
        for family, sets in family_bigrams.items()
    }


def _generate_examples(
    templates: list[list], per_family: int, rng: Random
) -> Iterator[tuple[str, int]]:
    """Yield augmented (text, label) examples from each class's templates. Class 0 is unknown.

    An example may drop leading words or one random word, and is padded with words sampled from the
    templates. Examples made only of random unigrams and bigrams are labelled unknown, so the model
    needs a longer matching sequence to predict a family.
    """
    sampled = [rng.choice(group) for groups in templates for group in groups]
    unigrams = [(word,) for template in sampled for word in template]
    ngrams = unigrams + [
        bigram for template in sampled for bigram in pairwise(template)
    ]

    def sample_noise(pool: list[tuple]) -> list[str]:
        chosen = rng.choices(pool, k=rng.choice([0, 0, 1, 3, 8, 30]))
        return [word for ngram in chosen for word in ("x", *ngram)] + ["x"] * bool(
            chosen
        )

    for label, groups in enumerate(templates):
        for _ in range(per_family if label else 3 * per_family):
            notice = list(rng.choice(rng.choice(groups)))
            if len(notice) > 6 and rng.random() < 0.5:
                del notice[: rng.randint(1, 3)]
            if len(notice) > 24 and rng.random() < 0.5:
                del notice[rng.randrange(len(notice) // 2)]
            yield " ".join(
                [*sample_noise(unigrams), *notice, *sample_noise(unigrams)]
            ), label
    for _ in range(3 * per_family):
        yield " ".join(sample_noise(ngrams) + sample_noise(ngrams)), 0
