"""Personal data in made-up texts: the patterns against a plain search, and the tagger on lines that it has not seen."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from lexivec.llm import chain_crf, personal_data
from lexivec.llm.personal_data import KINDS, find_personal_data, fit_tagger, pattern_spans, personal_spans, read_marks

# Invented lines in the notation of the labelled table; none of their names or numbers occurs there.
UNSEEN = """
Dear Mrs [p:Olga Tamm], we have your letter.
Herr [p:Ruben Kast] kommt morgen.
Señora [p:Elena Torrado] vive lejos.
Monsieur [p:Alain Fabre] est parti.
lorem ipsum [n:8273645510293847] dolor sit
number [n:1029384756102939] and nothing else
IBAN [n:NL91ABNA0417164300]
Telefon: [n:0391 5550188]
The third edition of 1987 has 212 pages and 14 maps.
On Monday The Old Man went to Sea again.
token = "a0b1c2d3e4f5a6b7c8d9e0f1a2b3c4d5e6f7a8b9"
buy 2 and get 50 percent off in 2022
""".strip().split("\n")


def plain_search(text):
    """The fixed patterns as they are written down, with Python's own search."""
    def luhn(digits):
        total = 0
        for i, d in enumerate(map(int, reversed(digits))):
            total += d if i % 2 == 0 else d * 2 - 9 * (d > 4)
        return total % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m[0])
    checks = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return [(kind, *m.span()) for kind, (pattern, check) in enumerate(checks) for m in re.finditer(pattern, text) if check(m)]


def test_patterns_equal_a_plain_search():
    rng = random.Random(3)
    pieces = ["a", "b.c", "@", "@", ".", "com", "-", "+", "+1", " ", " ", "(", ")", "0", "12", "255", "256", "1.2.3.4", "é", "\n",
              "4539148803436467", "x@y.zz", "555", "%"]
    for _ in range(4000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(1, 30)))
        assert pattern_spans(text) == plain_search(text), text


@pytest.mark.parametrize("piece", ["a", "7", "7.", "a@", "+1 ", "a.b@c.d ", "+"])
def test_patterns_take_linear_time(piece):
    pattern_spans(piece * 300_000)


def test_tagger_on_unseen_lines():
    model = fit_tagger()
    for line in UNSEEN:
        text, marks = read_marks(line)
        (found,) = personal_spans(pa.array([text]), model)
        assert [(KINDS[k], text[a:b]) for k, a, b in found] == [(KINDS[k], text[a:b]) for k, a, b in marks]


def test_long_lines_are_labelled_like_short_ones():
    model = fit_tagger()
    words = ["word"] * 3000
    places = [0, 31, 191, 192, 223, 224, 255, 256, 1500, 2999]
    for place in places:
        words[place] = "8273645510293847"
    text = " ".join(words)
    (found,) = personal_spans(pa.array([text]), model)
    assert [start for _, start, _ in found] == [m.start() for m in re.finditer("8273645510293847", text)]


def test_rows_of_all_kinds(documents, nothing, spark):
    model = fit_tagger()
    assert find_personal_data(documents, model).count() == documents.count()
    assert find_personal_data(nothing, model).count() == 0
    rows = [(1, "mail é x@y.org"), (1, "mail é x@y.org"), (None, None), (2, "")]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert [[tuple(span) for span in row.personal] for row in found] == [[("email", 7, 14)]] * 2 + [[], []]


def test_without_examples_nothing_is_tagged():
    model = fit_tagger([])
    assert personal_spans(pa.array(["Dear Mr Ulf Berg", None]), model) == [[], []]
    assert isinstance(model, chain_crf.ChainModel) and np.isfinite(model.weights).all()
    assert personal_data.PATTERNS == KINDS[:4]
