"""Small documents made up for the tests, and plain-Python versions of shared steps."""

import random
import re

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size int, row string"


def documents(spark, n=120, seed=1):
    """Documents with shared passages, copies, long and empty texts, nulls, repeated rows and clashing column names."""
    r = random.Random(seed)
    vocabulary = ["".join(r.choice("abcdeé") for _ in range(r.randint(1, 7))) for _ in range(80)]
    passages = [" ".join(r.choice(vocabulary) for _ in range(r.randint(3, 40))) + ".\n" for _ in range(40)]
    texts = ["".join(r.choice(passages) for _ in range(r.randint(1, 6))) for _ in range(n)]
    texts += [texts[3], texts[3] + " end", "", " \n\t", None, "a" * 700, " ".join(["same"] * 400), "☃① x y\r\n" * 9, passages[0] * 300]
    rows = [(i, t, "en", None if i % 11 == 0 else f"s{i % 4}", len(t or ""), i, "x") for i, t in enumerate(texts)]
    rows += [rows[5], rows[5], (None, texts[7], None, None, None, None, None)]
    return spark.createDataFrame(rows, DOCS), [(r[0], r[1]) for r in rows]


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def components(n, pairs, ids):
    """Smallest id reachable from each of n items."""
    top = list(range(n))

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    for a, b in pairs:
        top[find(a)] = find(b)
    least = {}
    for i in range(n):
        if ids[i] is not None:
            least[find(i)] = min(least.get(find(i), ids[i]), ids[i])
    return [least.get(find(i)) for i in range(n)]
