import re

import pytest

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_texts():
    """Made-up texts: null, empty, blanks, copies, near copies, a long one, and passages shared at odd places."""
    passage = " ".join(f"wort{k} ünd" for k in range(40))
    base = " ".join(f"token{k * k % 97} w{k}" for k in range(60))
    near = base.replace("w30", "changed")
    return [
        None, "", " \n\t", "One two.", "one  two.", "one two.", base, base, base.upper(), near, near + " tail", "é" + passage + "x", passage[3:] + " end",
        "intro " + passage + " middle " + passage, "a b c d e", "a b c d e f", "x" * 3000, "ab " * 40_000, "line 1\nline 2\nline 3\n" * 5, "\x02 \x1c Σ’ς İ 漢字 𝒳",
    ]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Rows over several partitions, with a repeated row and columns whose names operators use too."""
    rows = [(k, text, "en", k) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, part string, row long").repartition(3, "doc_id")


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")


def words(text, pattern):
    return re.findall(pattern, (text or "").translate(LOWER))
