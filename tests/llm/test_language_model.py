"""Language-model scores against a plain model in dictionaries, on small invented texts."""

from __future__ import annotations

import re
from collections import Counter
from math import log, log10

import numpy as np
import pytest

from panelcast.llm import language_model
from panelcast.llm.language_model import score_texts
from panelcast.llm.suffix_tree import DEPTH, LEAST_COUNT, LEAST_NEXT

END = "\n"


def tokens(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + [END]


class PlainModel:
    """The same tree, held in memory and asked word by word."""

    def __init__(self, texts: list[str | None]):
        self.seen = Counter()
        for text in texts:
            run = [END, *tokens(text)]
            self.seen.update((w,) for w in run[1:])
            self.seen.update(tuple(run[i - k:i + 1]) for k in range(1, DEPTH + 1) for i in range(k, len(run)))
        self.words = {g[0]: n for g, n in self.seen.items() if len(g) == 1}
        self.total, self.states = sum(self.words.values()), {}
        for size in range(1, DEPTH + 1):
            followers = {}
            for run, n in self.seen.items():
                if len(run) == size + 1 and n >= LEAST_NEXT and self.seen[run[:-1]] >= LEAST_COUNT:
                    followers.setdefault(run[:-1], {})[run[-1]] = n
            followers = {c: {w: n for w, n in f.items() if self.pays(c, w, n)} for c, f in followers.items()}
            kept = {c: f for c, f in followers.items() if f and self.diverges(c, f)}
            self.states |= kept

    def pays(self, context: tuple, word: str, n: int) -> bool:
        total = self.seen[context]
        return n * log(n / total / self.chance(context[1:], word)) > log(total) / 2

    def diverges(self, context: tuple, followers: dict[str, int]) -> bool:
        total, before = self.seen[context], {w: self.chance(context[1:], w) for w in followers}
        rest = total - sum(followers.values())
        gain = sum(n * log(n / total / before[w]) for w, n in followers.items())
        if rest:
            gain += rest * log(rest / total / max(1 - sum(before.values()), 1e-9))
        return gain > len(followers) * log(total) / 2

    def chance(self, context: tuple, word: str) -> float:
        if not context:
            return (self.words.get(word, 0) + 1) / (self.total + len(self.words) + 1)
        shorter = self.chance(context[1:], word)
        if context not in self.states:
            return shorter
        followers, total = self.states[context], self.seen[context]
        left = total - sum(followers.values()) + len(followers)
        return (followers.get(word, 0) + left * shorter) / (total + len(followers))

    def score(self, text: str | None) -> float:
        run = [END, *tokens(text)]
        return sum(log10(self.chance(tuple(run[max(0, i - DEPTH):i]), run[i])) for i in range(1, len(run)))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Each word leans on the two before it; copies, nulls, blank and long texts, and words in many scripts."""
    rng = np.random.default_rng(5)

    def text(n: int) -> str:
        out = [1, 2]
        for _ in range(n):
            out.append((out[-1] * 3 + out[-2] * 5 + 1) % 23 if rng.random() < 0.7 else int(rng.integers(0, 400)))
        return " ".join(f"{'Wort' if x % 2 else 'слово'}{x}" for x in out)

    made = [text(int(n)) for n in rng.integers(1, 200, 150)]
    return [*made, *made[:5], None, "", " \t\n", text(5000), "unseen words only", None]


@pytest.mark.parametrize("share", [language_model.FREQUENT_SHARE, 0.002, 2.0])
def test_scores_equal_the_plain_model(spark, texts, monkeypatch, share):
    """Whether words and runs are sent to every task or joined makes no difference."""
    monkeypatch.setattr(language_model, "FREQUENT_SHARE", share)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = PlainModel([t for i, t in enumerate(texts) if i % 3])
    assert {len(c) for c in model.states} == {1, 2}
    got = {r["row"].doc_id: r for r in score_texts(docs, docs.filter("doc_id % 3 != 0")).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words, row = tokens(text), got[i]
        assert (row.n_tokens, row.train_tokens) == (len(words), model.total)
        assert row.n_known == sum(w in model.words for w in words)
        assert row.base_score == pytest.approx(sum(log10(model.chance((), w)) for w in words))
        assert row.score == pytest.approx(model.score(text))


def test_chances_add_up_to_one(texts):
    model = PlainModel(texts)
    for context in [(), *model.states]:
        assert sum(model.chance(context, w) for w in [*model.words, "never seen"]) == pytest.approx(1)


def test_two_words_tell_the_next(spark):
    """Held-out texts in which only the last two words together tell the next one."""
    rng = np.random.default_rng(6)

    def text() -> str:
        pairs = rng.integers(0, 6, (50, 2))
        return " ".join(f"a{x} b{y} c{(x + y) % 6}" for x, y in pairs)

    docs = spark.createDataFrame([(i, text()) for i in range(120)], "doc_id long, text string")
    held = [r for r in score_texts(docs, docs.filter("doc_id < 100")).collect() if r["row"].doc_id >= 100]
    free = 100 * log10(6)                                    # two of three words are drawn from six
    assert all(r.score > -1.1 * free - 2 and r.score > 0.6 * r.base_score for r in held)


def test_no_training_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    assert [r.score for r in score_texts(docs, docs.limit(0)).collect()] == [0, 0, 0]
    assert score_texts(docs.limit(0), docs).count() == 0
