"""Single texts that are long or repetitive, through the operators that look inside texts."""

import os
import random
import time

import pytest

from covisit.llm.decontaminate import PassageIndex
from covisit.llm.jobs import vocabulary
from covisit.llm.lexical_search import terms
from covisit.llm.licenses import NoticeFinder, license_templates
from covisit.llm.minhash import minima
from covisit.llm.packing import token_ids
from covisit.llm.personal_data import PersonalDataFinder, plain_spans
from covisit.llm.shingles import shingle_hashes
from covisit.llm.simhash import text_fingerprint

# Texts made up for the tests.
HARD = {
    "blanks": "a" + " " * 1_000_000 + "b",
    "one word": "word " * 500_000,
    "long zeros": "host 1.2.3." + "0" * 5_000 + "1 is up",
    "numbers": " ".join(str(n * 7919 % 100_003) for n in range(60_000)),
    "special token": "one <|endoftext|> two",
}


@pytest.fixture(scope="module")
def finder():
    draw = random.Random(4)
    n = lambda: draw.randint(100, 255)
    return PersonalDataFinder().fit([f"call +1 ({n()}) 555-{n()}0 or mail a{n()}@b{n()}.example.com from {n()}.{n()}.1.{n()}"
                                     for _ in range(200)])


@pytest.mark.parametrize("name", HARD)
def test_one_text_stays_affordable(name, finder):
    text, start = HARD[name], time.process_time()
    index = PassageIndex([(1, "word " * 300), (2, "a b c d e f g h i j k l m n"), (3, "word word word")])
    found = {item for item, *_ in index.search(text)}
    assert found == ({1, 3} if name == "one word" else set())
    assert len(token_ids(text, vocabulary(), 1)) > 1
    spans = plain_spans(text)
    assert [s[0] for s in spans if s[0] == "ip"] == ["ip"] * (name == "long zeros")
    finder.added(text, spans)
    NoticeFinder(license_templates()).find(text)
    text_fingerprint(text), minima(shingle_hashes(text, 3)), terms(text)
    assert time.process_time() - start < 120


def test_ids_equal_the_published_tokenizer():
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    draw = random.Random(6)
    texts = ["", " ", "it's <|endoftext|> 漢字 é", "x" + " " * 3_000, "x" + "\n" * 2_001 + "y", " " * 2_500 + "\t" + " " * 1_500 + "z",
             "a\x1c" + " \x1c" * 1_200]
    texts += ["".join(draw.choices(["a", " ", "\n", "word", "'s", "7", "é", " " * 1_100, ".", "\t"], k=40)) for _ in range(200)]
    for text in texts:
        assert token_ids(text, vocabulary(), 1).tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1], text[:50]


def test_passages_equal_brute_force():
    draw = random.Random(9)
    pick = lambda n, most: [draw.choice("abcdefghijkl"[:most]) for _ in range(n)]
    for _ in range(150):
        items = [(n, pick(draw.randint(1, 25), draw.choice([1, 2, 12]))) for n in range(5)]
        doc = pick(draw.randint(0, 40), draw.choice([1, 2, 12]))
        for _, words in items[:3]:
            doc += words + pick(3, 12)
        index = PassageIndex([(n, " ".join(words)) for n, words in items])
        got = {n: row[1] for n, *row in index.search(" ".join(doc))}
        for n, words in items:
            size = min(13, len(words))
            shared = max((sum(a == b for a, b in zip(doc[i:i + size], words[j:j + size]))
                          for i in range(len(doc) - size + 1) for j in range(len(words) - size + 1)), default=0)
            # Runs of 13 words with two replaced, and shorter items as they are, must be found.
            if shared == size or (size == 13 and shared >= 11):
                assert n in got
            elif shared < size - 2 * (size >= 8):
                assert n not in got
