"""Operators at the edges of what they take; all texts and credentials are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from sirena.llm import packing, secrets, storage

made_up = random.Random(4)


@pytest.mark.parametrize("char", [" ", "a", "\n"])
def test_very_long_runs_are_encoded_like_the_library_does(char):
    definition = storage.tokenizer_file("byte_bpe_50k.json")
    text = "x" + char * 2_000_000 + "y"
    want = Tokenizer.from_str(definition.decode()).encode(text, add_special_tokens=False).ids
    assert np.array_equal(packing._encoder(definition)(text), want)


def test_a_format_is_learned_from_five_examples():
    keys = ["key-" + "".join(made_up.choices("0123456789", k=12)) + "-" + "".join(made_up.choices("GHJKL", k=6)) for _ in range(205)]
    ordinary = ["".join(made_up.choices("abdehinorst", k=made_up.randint(12, 18))) for _ in range(600)]
    formats = secrets.Formats({"access": keys[:5], "assign": [], "ordinary": ordinary[:300]})
    assert sum(map(formats.accept, keys[5:])) >= 180 and sum(map(formats.accept, ordinary[300:])) < 3
