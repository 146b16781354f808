"""Language identification by character language models.

One interpolated Kneser-Ney model per language, kept as sorted arrays of n-gram
hashes with their log probabilities. A text goes to the language with the
lowest cross-entropy per character; a text that even that model finds stranger
than any calibration text is rejected.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiolake.llm.batches import with_text_columns
from audiolake.llm.sampling import labelled_sample
from audiolake.llm.words import mix

ORDER = 3
TRAINING_TEXTS = 800  # per language
MARGIN = 0.5  # nats a character beyond the strangest calibration text
UNKNOWN = "und"
CHARACTERS = 1 << 18  # scored at a time
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)


def _grams(texts: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """N-gram hashes ending at each place, for lengths 1 to ORDER, and which places are text.

    Texts are set apart by enough padding that no n-gram spans two of them.
    """
    pad = np.zeros(ORDER, np.uint64)
    codes = np.concatenate([x for t in texts for x in (pad, t + np.uint64(1))] or [pad])
    grams = [mix(codes)]
    for _ in range(ORDER - 1):
        before = np.concatenate([pad[:1], grams[-1][:-1]])
        grams.append(mix(before * _STEP + codes))
    return grams, codes > 0


class CharacterModel:
    """Interpolated Kneser-Ney probabilities of one language's characters."""

    def __init__(self, texts: list[np.ndarray]):
        grams, real = _grams(texts)
        at = np.flatnonzero(real)
        self.levels = []
        types, first, counts = np.unique(grams[-1][at], return_index=True, return_counts=True)
        levels = [(types, at[first], counts)]
        for k in range(ORDER - 2, -1, -1):
            # Lower orders count in how many contexts an n-gram occurs, not how often.
            places = levels[-1][1]
            types, first, counts = np.unique(grams[k][places], return_index=True, return_counts=True)
            levels.append((types, places[first], counts))
        self.floor = -np.log(len(levels[-1][0]) + 1.0)
        for k, (types, places, counts) in enumerate(reversed(levels)):
            context = grams[k - 1][places - 1] if k else np.zeros(len(places), np.uint64)
            contexts, of, kinds = np.unique(context, return_inverse=True, return_counts=True)
            total = np.bincount(of, counts, len(contexts))
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            back = discount * kinds / total
            lower = np.exp(self._score([g[places] for g in grams], [g[places - 1] for g in grams], k))
            probability = (counts - discount) / total[of] + back[of] * lower
            self.levels.append((types, np.log(probability), contexts, np.log(back)))

    def _score(self, grams: list[np.ndarray], before: list[np.ndarray], upto: int) -> np.ndarray:
        out = np.full(len(grams[0]), self.floor)
        for k, (types, logs, contexts, back) in enumerate(self.levels[:upto]):
            context = before[k - 1] if k else np.zeros(len(out), np.uint64)
            at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            out = np.where(contexts[at] == context, out + back[at], out)
            at = np.minimum(np.searchsorted(types, grams[k]), len(types) - 1)
            out = np.where(types[at] == grams[k], logs[at], out)
        return out

    def score(self, grams: list[np.ndarray], before: list[np.ndarray]) -> np.ndarray:
        """Log probability of the last character of each n-gram given those before it."""
        return self._score(grams, before, ORDER)


def cross_entropies(models: list[CharacterModel], texts: list[str]) -> np.ndarray:
    """Nats per character of each text (rows) under each model (columns); 0 for an empty text."""
    sums, lengths = np.zeros((len(texts), len(models))), np.zeros(len(texts))
    start = 0
    while start < len(texts):
        end, size = start + 1, len(texts[start])
        while end < len(texts) and size + len(texts[end]) <= CHARACTERS:
            size += len(texts[end])
            end += 1
        group = [_code_points(t) for t in texts[start:end]]
        grams, real = _grams(group)
        at = np.flatnonzero(real)
        _, first, which = np.unique(grams[-1][at], return_index=True, return_inverse=True)
        places = at[first]
        sizes = np.fromiter(map(len, group), np.int64, len(group))
        owner = np.repeat(np.arange(start, end), sizes)
        lengths[start:end] = sizes
        for m, model in enumerate(models):
            value = model.score([g[places] for g in grams], [g[places - 1] for g in grams])[which]
            sums[:, m] += np.bincount(owner, value, len(texts))
        start = end
    return -sums / np.maximum(lengths, 1)[:, None]


class LanguageModels:
    """Models of all languages in a labelled sample, with the limit beyond which texts are rejected."""

    def __init__(self, texts: list[str], languages: list[str]):
        self.names = sorted(set(languages))
        train, check = [], []
        for name in self.names:
            own = [t for t, lang in zip(texts, languages) if lang == name and t]
            held = max(1, len(own) // 5)
            train.append([_code_points(t) for t in (own[held:] or own)] or [np.zeros(1, np.uint64)])
            check += own[:held]
        self.models = [CharacterModel(t) for t in train]
        self.limit = float(cross_entropies(self.models, check).min(axis=1).max(initial=0)) + MARGIN if self.names else 0.0

    def identify(self, texts: list[str | None]) -> dict[str, list]:
        """``lang_pred``, ``lang_score`` and ``lang_rejected`` of each text."""
        known = [bool(t) and any(map(str.isalpha, t)) and bool(self.names) for t in texts]
        entropy = cross_entropies(self.models, [t if k else "" for t, k in zip(texts, known)])
        names, scores, rejected = [], [], []
        for t, k, row in zip(texts, known, entropy):
            if not k:
                names.append(UNKNOWN), scores.append(0.0), rejected.append(True)
                continue
            best = int(row.argmin())
            names.append(self.names[best])
            # Longer texts say no more than 20 independent characters would.
            scores.append(float(1 / np.exp((row[best] - row) * min(len(t), 20)).sum()))
            # Short texts stray further from the mean.
            rejected.append(bool(row[best] > self.limit + 4 / np.sqrt(len(t))))
        return {"lang_pred": names, "lang_score": scores, "lang_rejected": rejected}


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id",
                  per_language: int = TRAINING_TEXTS) -> LanguageModels:
    """Fit on at most about ``per_language`` whole texts of each non-null language."""
    sample = labelled_sample(labelled.filter(F.col(lang).isNotNull() & F.col(text).isNotNull()),
                             lang, per_language, doc_id).select(text, lang, doc_id).orderBy(doc_id)
    rows = sample.collect()
    return LanguageModels([r[text] for r in rows], [r[lang] for r in rows])


def identify_languages(docs: DataFrame, models: LanguageModels, text: str = "text",
                       keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred, lang_score, lang_rejected`` from each whole text.

    Null texts and texts without a letter are ``und`` with score 0 and count
    as rejected. A rejected text still names its likeliest language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)
    return with_text_columns(docs, text, "lang_pred string, lang_score double, lang_rejected boolean",
                             lambda texts: shared.value.identify(texts), keep)
