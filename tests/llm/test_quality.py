import re

from rollcall.llm.quality import judge_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def statistics(text):
    text = text or ""
    words = WORD.findall(text)
    places = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i:i + 8]), []).append(i)
    repeated = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_statistics_match_brute_force(documents, odd_documents):
    for docs in (documents, odd_documents):
        for r in judge_documents(docs).select("doc.text", *COLUMNS, "base_failed").collect():
            want = statistics(r["text"])
            assert tuple(r[c] for c in COLUMNS) == want
            assert r["base_failed"] == (want[0] < 20 or 100 * want[4] > 30 * want[0])


def test_host_verdicts(spark):
    """In a host that mostly fails, a document with a minor flaw goes; the same one elsewhere, and clean ones, stay."""
    clean = " ".join(f"plain{i}" for i in range(40))
    flawed = clean + " ***** $$$$$"
    rows = [(i, "too short", "bad") for i in range(200)] + [(1000, flawed, "bad"), (1001, clean, "bad")]
    rows += [(2000 + i, clean, f"good{i % 9}") for i in range(200)] + [(3000, flawed, "good1"), (3001, flawed, None)]
    kept = {r["doc_id"]: r["kept"] for r in judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).select("doc.doc_id", "kept").collect()}
    assert not kept[0] and not kept[1000] and kept[1001] and kept[3000] and kept[3001] and kept[2000]


def test_plan_stays_in_the_engine(documents):
    plan = judge_documents(documents)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_empty(no_documents):
    assert judge_documents(no_documents).isEmpty()
