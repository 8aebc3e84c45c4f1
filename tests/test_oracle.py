"""Each job against a DuckDB statement of its result, on the sf0.01 and odd tables."""

import pytest

from slotframe.plans import audits, elements, features, files, publish, raw, reconcile, scaling, shapes, splits
from slotframe.streaming import catalog, record
from tests.conftest import duck, tables_dir
from tests.frames import assert_same_rows

CASES = [
    ("split_counts", publish.split_counts, publish.SPLIT_COUNTS_SQL, ["split", "label"]),
    ("class_balance", publish.class_balance, publish.CLASS_BALANCE_SQL, ["split"]),
    ("describe_record", publish.describe_record, publish.DESCRIBE_RECORD_SQL, ["split"]),
    ("card_split_table", publish.card_split_table, publish.CARD_SPLIT_TABLE_SQL, ["line"]),
    ("jet_substructure", shapes.jet_substructure, shapes.JET_SUBSTRUCTURE_SQL, ["shard_file", "shard_row"]),
    ("jet_images", shapes.jet_images, shapes.JET_IMAGES_SQL, ["shard_file", "shard_row"]),
    ("provenance", publish.provenance, publish.PROVENANCE_SQL, ["shard_file", "shard_row"]),
    ("shard_catalog", publish.shard_catalog, publish.SHARD_CATALOG_SQL, ["shard_file"]),
    ("shard_plan", publish.shard_plan, publish.SHARD_PLAN_SQL, ["split"]),
    ("order_audit", audits.order_audit, audits.ORDER_AUDIT_SQL, ["split"]),
    ("pt_tie_audit", audits.pt_tie_audit, audits.PT_TIE_AUDIT_SQL, ["split"]),
    ("constituent_multiplicity", audits.constituent_multiplicity, audits.CONSTITUENT_MULTIPLICITY_SQL, ["split", "n_constituents"]),
    ("label_check", audits.label_check, audits.LABEL_CHECK_SQL, ["shard_file", "shard_row"]),
    ("width_check", audits.width_check, audits.WIDTH_CHECK_SQL, ["shard_file", "shard_row"]),
    ("split_audit", audits.split_audit, audits.SPLIT_AUDIT_SQL, ["split"]),
    ("provenance_duplicates", audits.provenance_duplicates, audits.PROVENANCE_DUPLICATES_SQL, ["source_file", "source_row"]),
    ("non_finite_audit", audits.non_finite_audit, audits.NON_FINITE_AUDIT_SQL, ["split", "feature"]),
    ("feature_ranges", audits.feature_ranges, audits.FEATURE_RANGES_SQL, ["split", "feature"]),
    ("jet_feature_ranges", audits.jet_feature_ranges, audits.JET_FEATURE_RANGES_SQL, ["split", "feature"]),
    ("truncation_coverage", audits.truncation_coverage, audits.TRUNCATION_COVERAGE_SQL, ["split", "k"]),
    ("duplicate_record_rows", audits.duplicate_record_rows, audits.DUPLICATE_RECORD_ROWS_SQL, ["shard_file", "shard_row"]),
    ("strip_padding", raw.strip_padding, raw.STRIP_PADDING_SQL, ["archive", "source_file", "source_row"]),
    ("decode_label", raw.decode_label, raw.DECODE_LABEL_SQL, ["archive", "source_file", "source_row"]),
    ("named_features", raw.named_features, raw.NAMED_FEATURES_SQL, ["archive", "source_file", "source_row"]),
    ("padding_check", raw.padding_check, raw.PADDING_CHECK_SQL, ["archive", "source_file", "source_row", "slot"]),
    ("one_hot_check", raw.one_hot_check, raw.ONE_HOT_CHECK_SQL, ["archive", "source_file", "source_row"]),
    ("file_violation_report", raw.file_violation_report, raw.FILE_VIOLATION_REPORT_SQL, ["archive", "source_file"]),
    ("name_vector_check", raw.name_vector_check, raw.NAME_VECTOR_CHECK_SQL, ["source_file"]),
    ("float32_loss_audit", raw.float32_loss_audit, raw.FLOAT32_LOSS_AUDIT_SQL, ["archive", "source_file"]),
    ("duplicate_block_rows", raw.duplicate_block_rows, raw.DUPLICATE_BLOCK_ROWS_SQL, ["archive", "source_file", "source_row"]),
    ("sort_elements", elements.sort_elements, elements.SORT_ELEMENTS_SQL, ["shard_file", "shard_row"]),
    ("top_k_elements", elements.top_k_elements, elements.TOP_K_ELEMENTS_SQL, ["shard_file", "shard_row"]),
    ("densify", elements.densify, elements.DENSIFY_SQL, ["shard_file", "shard_row"]),
    ("one_hot", elements.one_hot, elements.ONE_HOT_SQL, ["shard_file", "shard_row"]),
    ("explode_constituents", elements.explode_constituents, elements.EXPLODE_CONSTITUENTS_SQL, ["shard_file", "shard_row", "idx"]),
    ("restore_blocks", elements.restore_blocks, elements.RESTORE_BLOCKS_SQL, ["source_file", "source_row"]),
    ("fit_scales", scaling.fit_scales, scaling.FIT_SCALES_SQL, ["feature"]),
    ("fit_scales_full_width", scaling.fit_scales_full_width, scaling.FIT_SCALES_FULL_WIDTH_SQL, ["feature"]),
    ("apply_scales", scaling.apply_scales, scaling.APPLY_SCALES_SQL, ["shard_file", "shard_row"]),
    ("scale_drift", scaling.scale_drift, scaling.SCALE_DRIFT_SQL, ["split", "feature"]),
    ("saved_scales_audit", scaling.saved_scales_audit, scaling.SAVED_SCALES_AUDIT_SQL, ["fit_id"]),
    ("apply_saved_scales", scaling.apply_saved_scales, scaling.APPLY_SAVED_SCALES_SQL, ["shard_file", "shard_row"]),
    ("prepare_features", features.prepare_features, scaling.PREPARE_FEATURES_SQL, ["shard_file", "shard_row"]),
    ("scaled_range_audit", scaling.scaled_range_audit, scaling.SCALED_RANGE_AUDIT_SQL, ["split", "feature"]),
    ("mirror_reconcile", reconcile.mirror_reconcile, reconcile.MIRROR_RECONCILE_SQL, ["source_file", "source_row"]),
    ("global_ordinal", splits.global_ordinal, splits.GLOBAL_ORDINAL_SQL, ["archive", "source_file", "source_row"]),
    ("take_by_index", splits.take_by_index, splits.TAKE_BY_INDEX_SQL, ["source_file", "source_row"]),
    ("source_catalog", files.source_catalog, files.SOURCE_CATALOG_SQL, ["path"]),
    ("checksum_audit", files.checksum_audit, files.CHECKSUM_AUDIT_SQL, ["path"]),
    ("column_roles", publish.column_roles, publish.COLUMN_ROLES_SQL, ["column"]),
    ("split_scan", publish.split_scan, publish.SPLIT_SCAN_SQL, ["shard_file", "shard_row"]),
    ("shard_write", publish.shard_write, publish.SHARD_WRITE_SQL, ["shard_file"]),
    ("invalid_records", features.invalid_records, features.INVALID_RECORDS_SQL, ["shard_file", "shard_row"]),
    ("stream_source_catalog", catalog.stream_source_catalog, catalog.STREAM_SOURCE_CATALOG_SQL, ["path"]),
    ("stream_split_counts", record.stream_split_counts, publish.SPLIT_COUNTS_SQL, ["split", "label"]),
    ("stream_apply_scales", record.stream_apply_scales, scaling.APPLY_SAVED_SCALES_SQL, ["shard_file", "shard_row"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, job, sql, key):
    tables = tables_dir(scale)
    actual = job(spark, tables).toPandas()
    expected = duck(tables).execute(sql).fetchdf()
    assert_same_rows(actual, expected, key)
