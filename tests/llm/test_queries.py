"""Compare each query's fully specified output columns with a pure-Python reference implementation."""

import hashlib
import html
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

from meterworks.llm import queries
from meterworks.sources.tables import table_path
from tests.frames import arrow_table, tuples
from tests.llm.corpus import EDGE_CASE_ROWS, brute_force_components, split_words
from tests.llm.test_katz import ReferenceKatzModel
from tests.llm.test_near_duplicates import reference_simhash
from tests.llm.test_secret_scan import EXPECTED_FINDINGS
from tests.llm.test_urls import brute_force_rules, tokenize_url

SECRET_PATTERNS = {
    "assign": (
        r"(?ai)(?:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}


def read_sorted_rows(data_dir, table, *columns):
    return sorted(
        zip(
            *pq.read_table(table_path(data_dir, table), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def texts(small_data):
    """Return the sample documents plus edge cases and synthetic credentials."""
    edge_cases = [
        *(text for _, text in EDGE_CASE_ROWS[:5]),
        "round and " * 20,
        *EXPECTED_FINDINGS,
    ]
    return sorted(
        [
            *read_sorted_rows(small_data, "documents", "doc_id", "text"),
            *zip(range(-1, -99, -1), edge_cases),
        ]
    )


@pytest.fixture(scope="module")
def data_dir(texts, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("documents"))
    pq.write_table(
        arrow_table("doc_id BIGINT, text STRING", texts),
        table_path(output_dir, "documents"),
    )
    return output_dir


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.tokenizer_file("word_bpe_49k.json"))


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def test_document_quality(spark, data_dir, texts):
    expected = []
    for doc_id, text in texts:
        words, lines = split_words(text), [
            line for line in (text or "").split("\n") if split_words(line)
        ]
        ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
        counts = Counter(ngrams)
        repeated_positions = {
            start + n
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(8)
        }
        metrics = (
            len("".join(words)),
            len(re.findall("[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)),
        )
        base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
        expected.append(
            (doc_id, len(words), *metrics, len(repeated_positions), base_failed)
        )
    actual = tuples(queries.document_quality(spark, data_dir))
    assert [row[:-1] for row in actual] == expected and not any(
        row[-2] and row[-1] for row in actual
    )


def test_url_verdicts(spark, small_data):
    site_verdicts = []
    for page_id, url in read_sorted_rows(small_data, "pages", "page_id", "url"):
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        host = host.encode().lower().decode()
        matches = [
            r
            for r in queries.SITE_RULES
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        rule = max(matches, key=lambda r: len(r.host + r.path), default=None)
        site_verdicts.append(
            (
                page_id,
                host,
                path,
                rule and rule.host + rule.path,
                rule and rule.verdict,
                url,
            )
        )
    mined_rules = brute_force_rules(
        sorted(
            {(url, verdict == "block") for *_, verdict, url in site_verdicts if verdict}
        )
    )
    expected = [
        (
            *row,
            verdict
            or (
                "block"
                if any(tokenize_url(url) >= set(rule) for rule, _ in mined_rules)
                else "allow"
            ),
        )
        for *row, verdict, url in site_verdicts
    ]
    assert (
        tuples(queries.url_verdicts(spark, small_data).drop("mined_rule")) == expected
    )


def test_page_texts(spark, small_data):
    expected = []
    for page_id, url, page in read_sorted_rows(
        small_data, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "</?(?:h1|p|br)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        expected.append(
            (page_id, url, text := "\n".join(filter(None, lines)), len(text))
        )
    assert tuples(queries.page_texts(spark, small_data)) == expected


def test_packed_documents(spark, data_dir, texts, tokenizer):
    expected = []
    for doc_id, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        chunks = [ids[start : start + 2048] for start in range(0, len(ids), 2048)]
        expected += [
            (doc_id, n, 2048 * n, len(chunk), zlib.crc32(pack_token_ids(chunk)))
            for n, chunk in enumerate(chunks)
        ]
    packed_df = queries.packed_documents(spark, data_dir)
    sequence_lengths = Counter()
    assert (
        tuples(packed_df, "doc_id", "piece", "start", "length", "ids_crc32") == expected
    )
    for sequence_id, offset, length in tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= 2048
        sequence_lengths[sequence_id] += length


def test_embedding_groups(spark, tmp_path):
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(size=(10, 16)), 8, axis=0) + rng.normal(
        0, 0.14, (80, 16)
    )
    labels = rng.choice([0, 1, None], 80).tolist()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    table = pa.table(
        {"vec_id": range(80), "embedding": vectors.tolist(), "label": labels}
    )
    pq.write_table(table, table_path(str(tmp_path), "embeddings"))

    def are_neighbours(i, j):
        return (
            i != j
            and labels[i] is not None
            and labels[i] == labels[j]
            and unit_vectors[i] @ unit_vectors[j] >= 0.98
        )

    group_ids = brute_force_components(list(range(80)), are_neighbours)
    expected = [
        (
            i,
            sum(are_neighbours(i, j) for j in range(80)),
            group_ids[i],
            group_ids[i] == i,
        )
        for i in range(80)
    ]
    assert (
        tuples(queries.embedding_groups(spark, str(tmp_path))) == expected
        and len(set(group_ids)) < 70
    )


def test_language_model_scores(spark, data_dir, texts):
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in texts
    }
    reference = ReferenceKatzModel(
        text for doc_id, text in texts if not held_out[doc_id]
    )
    for row, (doc_id, text) in zip(
        tuples(queries.language_model_scores(spark, data_dir)), texts, strict=True
    ):
        assert row[:2] == (doc_id, held_out[doc_id]) and row[2:] == pytest.approx(
            reference.figures(text), rel=1e-9
        )


def test_simhash_groups(spark, data_dir, texts):
    ids = [doc_id for doc_id, _ in texts]
    hashes = [reference_simhash(text) for _, text in texts]
    group_ids = brute_force_components(
        ids, lambda i, j: (hashes[i] ^ hashes[j]).bit_count() <= 4
    )
    assert tuples(queries.simhash_groups(spark, data_dir)) == list(
        zip(ids, map("{:016x}".format, hashes), group_ids)
    )


def test_secret_spans(spark, data_dir, texts):
    actual = tuples(queries.secret_spans(spark, data_dir))
    for row, (doc_id, text) in zip(actual, texts, strict=True):
        by_kind = [
            [
                (*match.span(), kind)
                for match in re.finditer(pattern, text or "")
                if len(match[1]) >= min_length
            ]
            for kind, (pattern, min_length) in SECRET_PATTERNS.items()
        ]
        spans = [
            f"{kind}:{start}:{end}"
            for start, end, kind in sorted(sum(by_kind, []), key=lambda span: span[0])
        ]
        assert row[:5] == (
            doc_id,
            *map(len, by_kind),
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert [
            span
            for span in row[5].split(",")
            if span.startswith(tuple(SECRET_PATTERNS))
        ] == spans


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    # These credentials are synthetic.
    rows = [
        (1, f"é Token = '{'0a' * 12}' secret=abc"),
        (2, f"{'f' * 24}api_key:abcdef"),
    ]
    pq.write_table(
        arrow_table("doc_id BIGINT, text STRING", rows),
        table_path(str(tmp_path), "documents"),
    )
    expected = ["assign:2:35,hex:11:35", "hex:0:25,assign:24:38"]
    actual = tuples(
        queries.secret_spans(spark, str(tmp_path)), "doc_id", "spans", "base_sha256"
    )
    assert [row[1:] for row in actual] == [
        (spans, hashlib.sha256(spans.encode()).hexdigest()) for spans in expected
    ]


def test_piece_ids(spark, data_dir, texts):
    processor = sentencepiece.SentencePieceProcessor(
        model_file=queries.tokenizer_file("piece_bpe_32k.model")
    )
    expected = [
        (doc_id, ids := processor.encode(text or ""), len(ids), True)
        for doc_id, text in texts
    ]
    assert tuples(queries.piece_ids(spark, data_dir)) == expected


def test_token_digests(spark, data_dir, texts, tokenizer):
    expected = []
    for doc_id, text in texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        payloads = (
            pack_token_ids(ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert tuples(queries.token_digests(spark, data_dir)) == expected
