"""Language identification in two levels: the language family, then the language within it.

Texts become hashed counts of letter sequences. Linear support vector machines, one for each pair
of families, vote for the family; the machines for each pair of its languages then separate those
close relatives. The machines are fitted with MLlib on a bounded sample; every text is predicted.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runway.session import cut_lineage

UNDETERMINED = "und"
# Rows a fit takes from each language, on average.
SAMPLE_PER_LANGUAGE = 800
FEATURES = 2048
LONGEST_SEQUENCE = 3

# Families by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af", "lb", "fy", "yi"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca", "gl", "oc"],
    "slavic": ["ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "bs", "sl", "mk"],
    "indo-iranian": ["hi", "ur", "bn", "pa", "mr", "gu", "ne", "fa", "ku", "ps"],
    "uralic": ["fi", "et", "hu"],
    "turkic": ["tr", "az", "kk", "uz", "ky", "tk"],
    "semitic": ["ar", "he", "mt", "am"],
}
_FAMILY = {language: family for family, languages in FAMILIES.items() for language in languages}

_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)


def family_of(language: str) -> str:
    return _FAMILY.get(language, language)


class LetterProfile:
    """Counts of one to three consecutive letters, hashed, on a square-root scale, of length one.

    Case is folded; each run of other characters counts as one boundary between words.
    """

    def __init__(self):
        self.letters = np.array([chr(i).isalpha() for i in range(sys.maxunicode + 1)])

    def __call__(self, text: str | None) -> np.ndarray:
        codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        codes = np.where(self.letters[codes], codes, np.uint32(0))
        codes = codes[(codes != 0) | (np.roll(codes, 1) != 0)]
        counts, mixed = np.zeros(FEATURES), np.zeros(len(codes), dtype=np.uint32)
        for size, multiplier in enumerate(_MULTIPLIERS[:LONGEST_SEQUENCE]):
            mixed = (mixed[:len(codes) - size] ^ codes[size:]) * multiplier
            mixed ^= mixed >> np.uint32(15)
            counts += np.bincount(mixed % np.uint32(FEATURES), minlength=FEATURES)
        scaled = np.sqrt(counts)
        return (scaled / (np.linalg.norm(scaled) or 1)).astype(np.float32)


def letter_profiles(text: Column) -> Column:
    @F.arrow_udf("array<float>")
    def profiles(texts: pa.Array) -> pa.Array:
        profile = LetterProfile()
        values = [profile(text.as_py()) for text in texts]
        return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * FEATURES,
                                        pa.array(np.concatenate(values) if values else [], pa.float32()))

    return profiles(text)


@dataclass
class PairVotes:
    """One machine for each pair of ``names``; a positive margin votes for the first of the pair."""

    names: list[str]
    pairs: list[tuple[int, int]] = field(default_factory=list)
    weights: list[np.ndarray] = field(default_factory=list)
    biases: list[float] = field(default_factory=list)

    def predict(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the winning name per row, and how surely it won its pairs (0 to 1)."""
        rows = np.arange(len(profiles))
        if not self.pairs:
            return np.zeros(len(profiles), dtype=np.int64), np.ones(len(profiles))
        margins = profiles @ np.stack(self.weights, axis=1) + np.array(self.biases)
        votes = np.zeros((len(profiles), len(self.names)))
        sure = np.ones_like(votes)
        for k, (first, second) in enumerate(self.pairs):
            chance = 1 / (1 + np.exp(-np.clip(2 * margins[:, k], -50, 50)))
            # The margin's share breaks ties between names with as many votes.
            votes[:, first] += (margins[:, k] > 0) + 1e-3 * chance
            votes[:, second] += (margins[:, k] <= 0) + 1e-3 * (1 - chance)
            sure[:, first] = np.minimum(sure[:, first], chance)
            sure[:, second] = np.minimum(sure[:, second], 1 - chance)
        best = votes.argmax(axis=1)
        return best, sure[rows, best]


@dataclass
class LanguageModel:
    """Votes between families, and between the languages of each family."""

    families: PairVotes
    languages: dict[str, PairVotes]

    def predict(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and score (the less sure of the two levels) of each profile."""
        names = np.full(len(profiles), UNDETERMINED, dtype=object)
        if not self.families.names:
            return names, np.zeros(len(profiles))
        family, score = self.families.predict(profiles)
        for k, name in enumerate(self.families.names):
            own = np.flatnonzero(family == k)
            if len(own):
                votes = self.languages[name]
                best, sure = votes.predict(profiles[own])
                names[own] = np.array(votes.names, dtype=object)[best]
                score[own] = np.minimum(score[own], sure)
        return names, score


def fit_language_model(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE,
                       id_column: str = "doc_id", text_column: str = "text",
                       language_column: str = "lang") -> LanguageModel:
    """Fit on about ``per_language`` rows of each language, chosen by a hash of id and text.

    Rows with a null language or a text without letters are not learned from. Without any rows the
    model calls every text undetermined; with one language it always answers that.
    """
    known = labelled.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                            F.col(language_column).alias("language")).filter(
        F.col("language").isNotNull() & has_letters("text"))
    shares = {row["language"]: min(1.0, per_language / row["count"]) for row in known.groupBy("language").count().collect()}
    if not shares:
        return LanguageModel(PairVotes([]), {})
    grain = 1 << 30
    chosen = F.pmod(F.xxhash64("id", "text"), F.lit(grain))
    limit = F.create_map(*[F.lit(x) for language, share in shares.items() for x in (language, int(share * grain))])
    sample = cut_lineage(known.filter(chosen < limit[F.col("language")]).select(
        "language", array_to_vector(letter_profiles(F.col("text"))).alias("features")))

    families: dict[str, list[str]] = {}
    for language in sorted(shares):
        families.setdefault(family_of(language), []).append(language)
    return LanguageModel(_fit_pairs(sample, families),
                         {name: _fit_pairs(sample, {x: [x] for x in languages}) for name, languages in families.items()})


def _fit_pairs(sample: DataFrame, groups: dict[str, list[str]]) -> PairVotes:
    """A machine for each pair of groups of languages."""
    votes = PairVotes(list(groups))
    for first, second in combinations(range(len(votes.names)), 2):
        ours, theirs = groups[votes.names[first]], groups[votes.names[second]]
        rows = sample.filter(F.col("language").isin(*ours, *theirs)).select(
            F.col("language").isin(*ours).cast("double").alias("label"), "features").coalesce(2)
        # A sample of a tiny table may hold only one side of the pair; that side then wins.
        sides = {row["label"] for row in rows.select("label").distinct().collect()}
        weights, bias = np.zeros(FEATURES), 1.0 if sides == {1.0} else -1.0
        if len(sides) == 2:
            model = LinearSVC(maxIter=25, regParam=1e-3, standardization=False).fit(rows)
            weights, bias = model.coefficients.toArray(), model.intercept
        votes.pairs.append((first, second))
        votes.weights.append(weights.astype(np.float32))
        votes.biases.append(bias)
    return votes


def has_letters(text_column: str) -> Column:
    return F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))


def predict_language(model: LanguageModel, text_column: str = "text") -> Column:
    """struct(language, score) of a text column; ``und`` with score 0 for a text without letters."""
    @F.arrow_udf("struct<language:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        profile, names, scores = LetterProfile(), [], []
        for lo in range(0, len(texts), 512):
            found, score = model.predict(np.stack([profile(t.as_py()) for t in texts[lo:lo + 512]]))
            names += list(found)
            scores += list(score)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                          ["language", "score"])

    unknown = F.struct(F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"))
    return F.when(has_letters(text_column), predict(F.col(text_column))).otherwise(unknown)


def least_clean_score(model: LanguageModel, held_out: DataFrame, text_column: str = "text",
                      language_column: str = "lang") -> float:
    """The score under which a text is in none of the model's languages.

    It lies halfway between a coin toss and the score that all but one in a thousand of the
    ``held_out`` texts reach whose language the model gets right; all of them are looked at. Without
    such texts it is 0.
    """
    known = held_out.filter(F.col(language_column).isNotNull() & has_letters(text_column))
    found = known.select(F.col(language_column).alias("known"), predict_language(model, text_column).alias("found"))
    reached = found.filter(F.col("known") == F.col("found.language")).agg(
        F.percentile_approx("found.score", 0.001, 100_000)).first()[0]
    return 0.0 if reached is None else min(reached, (reached + 0.5) / 2)


def identify_languages(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Language of every whole text: (id, language, score). Only the text is looked at.

    Null, empty and letterless texts are ``und`` with score 0; repeated rows are answered alike.
    """
    return documents.select(F.col(id_column), predict_language(model, text_column).alias("found")).select(
        id_column, "found.language", "found.score")
