import random
import re

import pytest

from taplake.llm.license_templates import NOTICES, PHRASES, LicenseTemplate
from taplake.llm.licenses import scan_licenses
from taplake.llm.queries import license_mentions
from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_id, documents, prose, read_rows


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def find_phrase_offsets(words, phrase):
    return [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]


def brute_force(text, templates, min_containment):
    """Compare every block with every template."""
    words = tokenize(text)
    stride = max(len(tokenize(template.text)) for template in templates)
    bigrams = list(zip(words, words[1:]))
    findings = set()
    for label, template_text, exact in templates:
        template_words = tokenize(template_text)
        template_bigrams = set(zip(template_words, template_words[1:]))
        if exact:
            findings |= {
                (offset, label, True, 1.0)
                for offset in find_phrase_offsets(words, template_words)
            }
            continue
        for start in range(0, len(bigrams), stride):
            containment = len(
                template_bigrams.intersection(bigrams[start : start + 2 * stride])
            ) / len(template_bigrams)
            if containment >= min_containment:
                findings.add((start, label, False, containment))
    return len(words), sorted(findings)


def run_license_scan(spark, texts, *options):
    result = index_by_id(scan_licenses(documents(spark, texts), *options))
    return [
        (row["n_words"], [tuple(finding.values()) for finding in row["findings"]])
        for _, row in sorted(result.items())
    ]


def test_filters_keep_all_blocks_that_meet_threshold(spark):
    rng = random.Random(1)

    def random_text(n_words):
        return " ".join(rng.choices("abcde", k=n_words))

    templates = [
        LicenseTemplate(f"t{i}", random_text(3 + i), exact=i < 3) for i in range(9)
    ]
    texts = [*EDGE_CASE_TEXTS, *[random_text(rng.randrange(80)) for _ in range(60)]]
    assert run_license_scan(spark, texts, templates, 0.7) == [
        brute_force(text, templates, 0.7) for text in texts
    ]


def test_finds_license_names_and_reworded_notices_at_any_offset(spark):
    notice = NOTICES[0].text.replace("person", "party").replace(", ", ",\n * ")
    texts = [
        "MIT\n-- License; mit license, admit licenses, MİT license, general public, license",
        "general public domain, public license",
        *[f"{prose(offset, offset)} {notice}" for offset in range(0, 70, 7)],
        f"{prose(1, 50_000)} Apache License",
    ]
    result = run_license_scan(spark, texts)
    assert result == [brute_force(text, (*PHRASES, *NOTICES), 0.8) for text in texts]
    assert [finding[:2] for finding in result[0][1]] == [
        (0, "mit"),
        (2, "mit"),
        (8, "gpl"),
    ]
    assert [{finding[1] for finding in findings} for _, findings in result[1:]] == [
        set(),
        *[{"mit"}] * 10,
        {"apache"},
    ]


def test_query_counts_every_license_name_occurrence(spark, sample_dir):
    result = index_by_id(license_mentions(spark, sample_dir))
    for document in read_rows(sample_dir, "documents"):
        words, row = tokenize(document["text"]), result[document["doc_id"]]
        labels_by_offset = {
            offset: label
            for label, text, _ in PHRASES
            for offset in find_phrase_offsets(words, tokenize(text))
        }
        assert (row["n_words"], row["n_base"]) == (len(words), len(labels_by_offset))
        assert (row["first_word"], row["last_word"]) == (
            min(labels_by_offset, default=None),
            max(labels_by_offset, default=None),
        )
        assert row["base_labels"] == ",".join(sorted(set(labels_by_offset.values())))
        assert set(labels_by_offset.values()) <= set(row["labels"].split(","))
        assert (row["score"] > 0) == bool(row["labels"])
    assert any(row["n_base"] for row in result.values())


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, ["gpl"]), [LicenseTemplate("gpl", "GPL")])
