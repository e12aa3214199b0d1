"""Quality rules against a plain Python version, on texts made up for the test."""

import random
import re
from collections import Counter

from jobflow.llm.line_quality import judge_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, line string, host string"


def measures(text: str) -> tuple:
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if times[w] > 1:
            covered |= set(range(i, i + 5))
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures_and_verdicts(spark):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefgé😀", k=rng.randint(1, 7))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    footer = "Contact us | terms and conditions apply to all 2026 offers"
    rows = [(i, f"{prose(40)}\n{footer.replace('2026', str(i))}", "a") for i in range(30)]
    # Little but the footer, on the host that repeats it and on another one.
    rows += [(50, f"{footer} \nok then", "a"), (51, f"{footer}\nok then", "b"), (52, f"{footer}\nok then", None)]
    # Copies of one page do not make its lines common.
    page = prose(60)
    rows += [(100 + i, page, "c") for i in range(40)]
    odd = [None, "", " \n\t\n ", "a b c d", "a b c d e " * 9, "x\nx\n\nx\r\nx", "w " * 5000, prose(20) + "\n" + "# $% <b>"]
    rows += [(200 + i, t, "a") for i, t in enumerate(odd)] + [(None, prose(12), "a"), (7, prose(30), "a"), (7, None, None)]
    found = judge_quality(spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA)).collect()

    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert Counter((r.doc_id, *(r[c] for c in columns)) for r in found) == Counter((i, *measures(t or "")) for i, t, _ in rows)
    kept = {r.doc_id: r.kept for r in found}
    assert all(kept[i] for i in range(30) if i != 7) and all(kept[100 + i] for i in range(40))
    assert (kept[50], kept[51], kept[52]) == (False, True, True)
    for r in found:
        assert r.base_failed == (r.n_words < 10 or r.n_repeat_words * 5 > r.n_words) and not (r.kept and r.base_failed)


def test_no_documents(spark):
    assert judge_quality(spark.createDataFrame([], SCHEMA)).collect() == []


def test_common_lines_are_taken_out_before_the_verdict(spark):
    # Made-up words without digits, which all count as the same number in a line.
    letters = str.maketrans("0123456789", "abcdefghij")
    words = lambda start, n: " ".join(f"w{i}".translate(letters) for i in range(start, start + n))
    menu = "home news about us"
    rows = [(i, f"{words(100 * i, 20)}\n\n{menu}\n{words(100 * i + 50, 3)}", "a", "", "") for i in range(20)]
    # Long enough only with the menu, and the same text where nobody repeats it.
    short = f"{menu}\n{words(9000, 8)}"
    found = {r.doc_id: r for r in judge_quality(spark.createDataFrame([*rows, (50, short, "a", "", ""), (51, short, "b", "", "")], SCHEMA)).collect()}
    assert all(found[i].text == t.replace(f"{menu}\n", "") and found[i].kept for i, t, *_ in rows)
    assert (found[50].text, found[50].base_failed, found[50].kept) == (words(9000, 8), False, False)
    assert (found[51].text, found[51].kept) == (short, True)
