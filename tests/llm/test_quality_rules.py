import re
from collections import Counter

from rampside.llm.quality_rules import Threshold, apply_quality_rules
from rampside.llm.queries import quality_verdicts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    split_on_whitespace,
    read_table_rows,
)
from tests.support import rows_to_dict, data_dir

LINES = [f"the {generate_text(i, 9)}." for i in range(12)]


def reference_quality_verdict(doc_id, text, *_):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated_words = len(
        {i + j for i, t in enumerate(trigrams) if counts[t] > 1 for j in range(3)}
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    sizes = len(words), len("".join(words))
    return (
        doc_id,
        *sizes,
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def test_quality_metrics_match_reference(spark, corpus_folder):
    texts = [
        "a a",
        "a a a",
        "a a a a",
        "a b c x a b c",
        "a\n \n \na\na \n\n",
        "<😀> #|",
    ]
    texts += [generate_text(i, 3 * i, 4) for i in range(40)]
    texts += [
        f"{generate_text(1, 15)} {generate_text(2, n_filler)} {generate_text(1, 15)}"
        for n_filler in (29, 30, 31)
    ]
    rows = [
        *read_table_rows("documents", "doc_id", "text"),
        *enumerate(texts, 500),
        *EDGE_CASE_ROWS,
    ]
    verdicts = quality_verdicts(spark, corpus_folder(rows))
    assert to_multiset(verdicts.drop("kept", "failed_rules")) == Counter(
        reference_quality_verdict(*r) for r in rows
    )
    assert verdicts.filter("kept AND base_failed").isEmpty()


def test_each_rule_flags_only_violating_documents(spark):
    lines_by_rule = {
        "": LINES,
        "n_words": LINES[:4],
        "mean_word_length": [line.replace("w", "w" * 9) for line in LINES],
        "symbol_ratio": [f"{line}##" for line in LINES],
        "stop_word_ratio": [line.removeprefix("the") for line in LINES],
        "dup_line_ratio": [
            text for line in LINES[:6] for text in (line, "menu", "menu")
        ],
        "bullet_line_ratio": [f" • {line}" for line in LINES],
        "ellipsis_line_ratio": [f"{line}..\r" for line in LINES],
        "shouted_line_ratio": [line.upper() for line in LINES],
    }
    docs = documents(spark, list(enumerate(map("\n".join, lines_by_rule.values()))))
    failed_rules = rows_to_dict(apply_quality_rules(docs), "doc_id", "failed")
    assert [",".join(failed_rules[i]) for i in range(len(lines_by_rule))] == list(
        lines_by_rule
    )
    custom_filtered_df = apply_quality_rules(
        docs, [Threshold("n_words", high=40)]
    ).filter("kept")
    assert [row.doc_id for row in custom_filtered_df.collect()] == [1]


def test_retains_high_quality_documents_without_shuffles_or_python_udfs(spark):
    verdicts = quality_verdicts(spark, data_dir("sf0.01"))
    plan = verdicts.filter("kept")._jdf.queryExecution().executedPlan().toString()
    assert (
        not re.search("Exchange|Python|Arrow", plan) and plan.count("arrays_zip") == 1
    )
    passed_by_id = rows_to_dict(verdicts.filter("NOT base_failed"), "doc_id", "kept")
    labels = read_table_rows("labels", "doc_id", "quality", scale="sf0.01")
    confusion_matrix = Counter(
        (quality, passed_by_id[doc_id])
        for doc_id, quality in labels
        if doc_id in passed_by_id
    )
    assert confusion_matrix[1, False] < 0.03 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > confusion_matrix[0, True]
