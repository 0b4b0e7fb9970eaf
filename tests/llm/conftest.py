import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def texts():
    """Made-up texts: random words, near copies, shared passages, and odd ones."""
    rnd = random.Random(5)
    names = ["".join(rnd.choices("abcdeéß", k=rnd.randint(1, 8))) for _ in range(300)]
    words = lambda n: rnd.choices(names, k=n)
    passage = " ".join(words(40))
    out = [" ".join(words(rnd.randint(1, 120))) for _ in range(50)]
    base = words(150)
    for edits in (0, 0, 1, 2, 5, 9, 30):
        copy = list(base)
        for i in rnd.sample(range(150), edits):
            copy[i] = "edit" + str(rnd.random())
        out.append(" ".join(copy))
    out += [f"{a} {passage} {b}" for a, b in zip(out[:8], out[8:16])]
    return out + [None, "", " \t\n", "x", "a b", "A B", "the " * 60, "aa" * 300, "a b", "!!! ???", "漢字 かな " * 30]


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(3 * i + 1, t, "en" if i % 3 else None, [None, "a", "b", "c"][i % 4], 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def by_id(docs):
    return {r.doc_id: r.text or "" for r in docs.orderBy("doc_id").collect()}
