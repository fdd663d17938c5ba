"""Test the word window filter against exact n-gram lookups."""

import random

import pyarrow as pa
import pytest

from starcask.llm.decontamination import OverlapThresholds
from starcask.llm.window_filter import WindowFilter
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_random_text, plain_words


def extract_word_ngrams(text: str, length: int) -> set[tuple]:
    words = plain_words(text)
    return {
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    } - {()}


@pytest.mark.parametrize("limits", [OverlapThresholds(), OverlapThresholds(6, 0.5)])
@pytest.mark.parametrize(("size", "most_strays"), [(20_000, 0), (1, 400)])
def test_filter_has_no_false_negatives_and_bounded_false_positives(
    limits, size, most_strays
):
    rng = random.Random(7)
    items = [
        "",
        "?!",
        *(generate_random_text(rng, word_count) for word_count in range(1, 40)),
    ]
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        generate_random_text(rng, 200) for _ in range(100)
    ]
    for item in items * 5:
        excerpt = item.split()[rng.randrange(3) :][: rng.randrange(4, 14)]
        texts.append(f"{generate_random_text(rng, 3)} {', '.join(excerpt).upper()}")
    window_filter = WindowFilter(size)
    for batch in (items[:20], [], items[20:]):
        window_filter.add(pa.array(batch, pa.string()), limits.window)

    lengths = {item: limits.window(len(plain_words(item))) for item in items}
    indexed_ngrams = set().union(
        *(extract_word_ngrams(item, length) for item, length in lengths.items())
    )
    true_matches = {
        t
        for t in texts
        if any(
            extract_word_ngrams(t, n) & indexed_ngrams for n in set(lengths.values())
        )
    }
    candidates = set(
        pa.array(texts).filter(window_filter.may_hold(pa.array(texts))).to_pylist()
    )
    assert len(true_matches) > 50 and true_matches <= candidates
    assert len(candidates - true_matches) <= most_strays
    assert window_filter.may_hold(pa.array([""])).to_pylist() == [False]
