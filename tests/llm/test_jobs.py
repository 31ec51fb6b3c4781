"""End-to-end tests for the corpus jobs on the sample tables."""

import hashlib
import html
import re
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, chain, combinations

import duckdb
import numpy as np
import pandas as pd
import pytest

from sigmatide.cli import main
from sigmatide.llm import jobs, jobs_sql
from tests.llm.corpus import connected_components
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def tables(sample_market) -> dict[str, pd.DataFrame]:
    names = ("documents", "pages", "benchmark", "labels")
    return {name: pd.read_parquet(f"{sample_market}/{name}.parquet") for name in names}


@pytest.fixture(scope="module")
def texts(tables) -> pd.Series:
    return tables["documents"].set_index("doc_id").text.sort_index().fillna("")


@pytest.fixture
def report(run, sample_market):
    return lambda job: run(job, sample_market).pipe(
        lambda df: df.set_index(df.columns[0]).sort_index()
    )


def run_duckdb_query(sql: str, **views: pd.DataFrame) -> pd.DataFrame:
    with duckdb.connect() as connection:
        for name, df in views.items():
            connection.register(name, df)
        return connection.sql(sql).df()


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_counts_flag_long_documents(report, texts):
    df = report(jobs.token_counts)
    assert df.n_bytes.tolist() == [len(text.encode()) for text in texts]
    assert df.over_limit.tolist() == (df.n_tokens > 1024).tolist()


def test_near_duplicate_components_match_reference_sql(report, tables):
    expected = run_duckdb_query(jobs_sql.NEAR_DUPLICATE_COMPONENTS, **tables)
    assert_same_rows(
        report(jobs.near_duplicate_components).reset_index(), expected, "doc_id"
    )


def test_minhash_groups_match_reference_sql(report, tables):
    assert_same_rows(
        report(jobs.minhash_groups).reset_index(),
        run_duckdb_query(jobs_sql.NEAR_COPY_GROUPS, **tables),
        "doc_id",
    )


def test_benchmark_search_matches_reference_sql(report, tables):
    assert_same_rows(
        report(jobs.benchmark_search).reset_index(),
        run_duckdb_query(jobs_sql.BEST_MATCHES, **tables),
        "item_id rank",
    )


def test_secret_report_counts_plaintext_secrets_and_hashes_spans(report, texts):
    assignment_pattern = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {
        "assign": (assignment_pattern, 2, 12),
        "access": ("AKIA[A-Z0-9]+", 0, 18),
        "hex": ("[0-9a-f]+", 0, 16),
    }
    df = report(jobs.secret_report)
    for text, row in zip(texts, df.itertuples(), strict=True):
        matches = {
            kind: [m for m in re.finditer(p, text) if len(m[g]) >= n]
            for kind, (p, g, n) in rules.items()
        }
        spans = sorted(
            ((kind, *m.span()) for kind in matches for m in matches[kind]),
            key=lambda span: span[1],
        )
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(
            map(len, matches.values())
        )
        assert (row.spans, row.base_sha256) == (
            serialised_spans,
            hashlib.sha256(serialised_spans.encode()).hexdigest(),
        )
    assert df.n_assign.sum() > 0


def test_page_texts_match_article_content(report, tables):
    articles = (
        tables["pages"]
        .sort_values("page_id")
        .html.str.extract("(?s)<article>(.*)</article>")[0]
    )
    blocks = (
        [" ".join(html.unescape(part).split()) for part in re.split("<[^>]*>", article)]
        for article in articles
    )
    assert report(jobs.page_texts).text.tolist() == [
        "\n".join(filter(None, parts)) for parts in blocks
    ]


def test_quality_predictions_match_held_out_labels(report, tables):
    df = (
        tables["labels"]
        .join(report(jobs.quality_report), "doc_id")
        .query("not base_failed")
    )
    keep_rate = df.groupby("quality").kept.mean()
    assert keep_rate[1] > 0.99 and keep_rate[0] < 0.1


def test_shards_contain_all_documents_in_order(report, texts, word_ids):
    df = report(jobs.write_token_shards)
    ids = [[*word_ids(text), 1] for text in texts]
    assert df.ids_crc32.tolist() == list(map(checksum, ids))
    assert (df.start + df.n_tokens).tolist() == list(
        accumulate(map(len, ids))
    ) and df.start.iloc[0] == 0


def test_packing_plan_preserves_tokens_with_minimal_padding(report, texts, word_ids):
    df = report(jobs.packing_plan)
    ids = {doc_id: [*word_ids(text), 2] for doc_id, text in texts.items()}
    assert all(
        row.ids_crc32 == checksum(ids[row.Index][row.start :][: row.length])
        for row in df.itertuples()
    )
    assert (
        df.length.sum()
        == sum(map(len, ids.values()))
        > 0.99 * 4096 * df.sequence_id.nunique()
    )


def test_flags_exactly_the_contaminated_documents(report, texts, tables):
    items = [item.lower() for item in tables["benchmark"].text]
    df = report(jobs.contamination_report)
    contains_item = texts.str.lower().map(lambda text: any(i in text for i in items))
    assert contains_item.any() and df.contaminated[contains_item].all()
    assert (df.coverage[df.contaminated & ~contains_item] > 0.5).all()


def test_unigram_scores_match_reference_sql(report, tables):
    df = report(jobs.language_model_scores).reset_index()
    assert df.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in df.doc_id
    ]
    expected = run_duckdb_query(
        jobs_sql.UNIGRAM_SCORES, **tables, held_out=df[df.held_out]
    )
    assert_same_rows(df[expected.columns], expected, "doc_id")
    assert df.bits_per_byte[df.held_out].median() < 2.5


def find_similar_line_pairs(lines: list[str]) -> set[tuple[int, int]]:
    """Return all line index pairs with a Jaccard similarity of at least 80%.

    Uses prefix filtering: two such lines must share a shingle that is among the rarest 20% of each.
    """
    shingle_sets = [
        {line[i : i + 10] for i in range(max(len(line) - 9, 1))} for line in lines
    ]
    frequency = Counter(chain.from_iterable(shingle_sets))
    inverted_index = defaultdict(list)
    for line_id, shingles in enumerate(shingle_sets):
        for _, shingle in sorted(zip(map(frequency.get, shingles), shingles))[
            : len(shingles) // 5 + 1
        ]:
            inverted_index[shingle].append(line_id)
    candidates = {
        pair
        for line_ids in inverted_index.values()
        for pair in combinations(line_ids, 2)
    }
    return {
        (a, b)
        for a, b in candidates
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    }


def test_line_dedup_has_no_false_positives_and_high_recall(report, texts):
    lines = list(dict.fromkeys(filter(str.strip, "\n".join(texts).split("\n"))))
    edges = find_similar_line_pairs(lines)
    redundant = {
        lines[line_id]
        for line_id, root in connected_components(set(chain(*edges)), edges).items()
        if line_id != root
    }
    output_lines = list(
        filter(str.strip, "\n".join(report(jobs.deduplicated_lines).text).split("\n"))
    )
    assert [line for line in output_lines if line not in redundant] == [
        line for line in lines if line not in redundant
    ]
    assert len(redundant & set(output_lines)) <= 0.005 * len(redundant)


def test_cli_runs_corpus_job(spark, sample_market, tmp_path):
    main(
        [
            "token_counts",
            sample_market,
            "--limit",
            "100",
            "--save",
            f"{tmp_path}/counts",
        ],
        [jobs],
    )
    df = pd.read_parquet(tmp_path / "counts")
    assert df.over_limit.equals(df.n_tokens > 100)
