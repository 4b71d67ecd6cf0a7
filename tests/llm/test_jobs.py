import pytest

from tallyhouse.catalog import plain_sql
from tallyhouse.llm import jobs
from tallyhouse.llm.tables import SCHEMAS
from tests.llm.support import write_corpus
from tests.support import assert_matches_sql

LEADING_COLUMNS = {
    jobs.near_duplicate_groups: "doc_id long, n_shingles long, component_id long",
    jobs.document_languages: "doc_id long, held_out boolean, lang_pred string, score double",
    jobs.secret_findings: "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string",
    jobs.quality_scores: "doc_id long, held_out boolean, score double, predicted int",
    jobs.pseudonymised_documents: "doc_id long, text string",
    jobs.packed_pieces: "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long",
    jobs.line_deduplicated_documents: "doc_id long, text string",
    jobs.embedding_neighbours: "query_id long, rank int, vec_id long, score double",
    jobs.benchmark_contamination: "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string",
    jobs.archived_pages: "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long",
}


@pytest.mark.parametrize("job", list(filter(plain_sql, LEADING_COLUMNS)))
def test_job_matches_reference_sql(spark, data_root, job):
    assert_matches_sql(
        job(spark, str(data_root / "sf0.01")), plain_sql(job), data_root / "sf0.01"
    )


@pytest.mark.filterwarnings("ignore:.*anyone can reverse")
@pytest.mark.parametrize("job", LEADING_COLUMNS)
def test_empty_input_returns_no_rows_with_expected_schema(spark, tmp_path, job):
    result_df = job(spark, write_corpus(tmp_path, **dict.fromkeys(SCHEMAS, [])))
    schema_ddl = ", ".join(f"{name} {dtype}" for name, dtype in result_df.dtypes)
    assert schema_ddl.replace("bigint", "long").startswith(LEADING_COLUMNS[job])
    assert result_df.collect() == []


def test_pseudonymisation_warns_without_key(spark, data_root):
    with pytest.warns(UserWarning, match=jobs.PSEUDONYM_KEY_CONF):
        jobs.pseudonymised_documents(spark, str(data_root / "sf0.001"))
