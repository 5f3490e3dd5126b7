import re
from collections import Counter

from adpulse.llm.line_rules import apply_line_rules

SCHEMA = "text string, hashes string, lost int"


def plain_counts(text):
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    many = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if many[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_counts_equal_plain_python(spark):
    texts = [None, "", " \t\n", "one", "a b c", "a b c a b c", "a a a a a", "x y z. \nx y z. \n\nx y z. ", "é è ê # $$ |",
             " lead and trail \r\n", "a b c d a b c e b c d", "la la " * 4000, "<b>&amp;</b>　wide 字字"]
    got = apply_line_rules(spark.createDataFrame([(t, "old", 7) for t in texts], SCHEMA)).collect()
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(r.text), r.text
    assert len(got) == len(texts) and {r.hashes for r in got} == {"old"}


def test_lines_are_removed_before_the_verdict(spark):
    good = "This line is a sentence that tells the reader something."
    cases = {
        f"{good}\n{good}": (f"{good}\n{good}", True),
        f"{good}\nHome | News | Sport | Contact.": (good, True),
        f"{good}\n{'We and our partners use cookies to make this site better for you. ' * 8}\n{good * 9}": (f"{good}\n{good * 9}", True),
        f"The baker sold one cookie. {good * 9}": (f"The baker sold one cookie. {good * 9}", True),
        f"{good}))))))))))))": (f"{good}))))))))))))", True),
        f"{good}\nWe use cookies.\n{good}": (f"{good}\n{good}", True),
        f"BUY!! NOW!! THE!! BEST!! ONE.\n{'no end ' * 30}\n{good}": (good, False),
        "All $$$ of ### it &&& is *** symbols.": ("", False),
    }
    got = {r.text: (r.clean_text, r.kept) for r in
           apply_line_rules(spark.createDataFrame([(t, "", 0) for t in cases], SCHEMA)).collect()}
    assert got == cases
    assert apply_line_rules(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sentences_of_other_scripts_and_padded_lines_pass(spark):
    lines = ["这是一个完整的句子。", "これは文です！", "「これは文ですか？」", "यह एक वाक्य है।", "هل هذه جملة؟", "یہ ایک جملہ ہے۔",
             "A padded sentence." + " " * 30, "A padded sentence.\u3000\u00a0\t" + " " * 12 + "\r"]
    df = spark.createDataFrame([(t, "", 0) for t in [*lines, "没有句号的菜单", "no end" + " " * 30]], SCHEMA)
    assert {r.text for r in apply_line_rules(df).collect() if r.kept and r.clean_text == r.text} == set(lines)
