"""Small made-up corpora for the tests of the corpus operators."""

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text):
    return WORD.findall(lower(text))


def sentences(seed, n, size=12):
    """``n`` lines of invented words, the same for the same seed."""
    draw = random.Random(seed)
    syllables = ["ba", "ke", "Lo", "mi", "nu", "é", "ra", "st", "ти"]
    return [" ".join("".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(size)) for _ in range(n)]


def odd_rows():
    """Invented texts: copies, near copies, shared passages, and nulls, blanks and repeated rows."""
    base, shared = sentences(1, 12), sentences(2, 6)
    near = [*base[:-1], base[-1] + " changed"]
    texts = {
        1: "\n".join(base),
        2: "\n".join(base).upper().replace("É", "é").replace("ТИ", "ти"),
        3: "\n".join(near),
        4: "\n".join([*sentences(3, 5), *shared]),
        5: "\n".join([*shared, *sentences(4, 9)]),
        6: None,
        7: "",
        8: " \t\n\x0b ",
        9: "one",
        10: "One",
        11: "two words",
        12: "\x00 nul \x00 bytes",
        13: "a " * 3000,
        14: "x" * 5000,
        15: "\n".join(sentences(5, 400)),
        16: "Lines\r\nwith returns\r\n\r\n" * 40,
        17: "▁ mark ▁▁ <0x41>  two  spaces \n\n end ",
    }
    rows = [(i, t, "en", f"host{i % 3}", len(t or "")) for i, t in texts.items()]
    return [*rows, rows[0], rows[6], (None, texts[4], None, None, None), (18, None, None, None, None)]


def odd_docs(spark):
    """``odd_rows`` with extra columns whose names the operators use themselves."""
    names = ["rules", "kept", "row", "score", "cut", "place", "ranges", "key", "ids", "rare", "overlap", "n_words", "matches"]
    docs = spark.createDataFrame(odd_rows(), SCHEMA).repartition(3)
    return docs.selectExpr("*", *(f"'extra' AS `{n}`" for n in names))
