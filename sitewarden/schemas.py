"""Explicit schemas for all input tables.

Schema inference is avoided because it would read the rule ``1910.1200`` as ``1910.12`` and the
citation ``01001`` as ``1001``.
"""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
DOLLARS = DecimalType(12, 2)
TOTAL_DOLLARS = DecimalType(22, 2)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


DATASET_SCHEMAS = {
    "accident": build_schema(
        summary_nr=BIGINT,
        event_date=DATE,
        event_desc=TEXT,
        event_keyword=TEXT,
        fatality=TEXT,
        load_dt=TIMESTAMP,
    ),
    "accident_abstract": build_schema(
        summary_nr=BIGINT, line_nr=BIGINT, abstract_text=TEXT, load_dt=TIMESTAMP
    ),
    "accident_injury": build_schema(
        summary_nr=BIGINT,
        rel_insp_nr=BIGINT,
        injury_line_nr=INT,
        age=INT,
        degree_of_inj=INT,
        load_dt=TIMESTAMP,
    ),
    "inspection": build_schema(
        activity_nr=BIGINT,
        estab_name=TEXT,
        site_address=TEXT,
        site_city=TEXT,
        site_state=TEXT,
        site_zip=TEXT,
        mail_address=TEXT,
        naics_code=TEXT,
        insp_type=TEXT,
        nr_in_estab=INT,
        open_date=DATE,
        close_conf_date=DATE,
        load_dt=TIMESTAMP,
    ),
    "violation": build_schema(
        activity_nr=BIGINT,
        citation_id=TEXT,
        standard=TEXT,
        viol_type=TEXT,
        gravity=INT,
        nr_exposed=INT,
        issuance_date=DATE,
        abate_date=DATE,
        initial_penalty=DOLLARS,
        current_penalty=DOLLARS,
        load_dt=TIMESTAMP,
    ),
    "violation_event": build_schema(
        activity_nr=BIGINT,
        citation_id=TEXT,
        hist_event=TEXT,
        hist_date=DATE,
        hist_penalty=DOLLARS,
        load_dt=TIMESTAMP,
    ),
    "violation_gen_duty_std": build_schema(
        activity_nr=BIGINT,
        citation_id=TEXT,
        line_nr=BIGINT,
        line_text=TEXT,
        load_dt=TIMESTAMP,
    ),
}

CATALOG_SCHEMA = build_schema(
    part_title=TEXT,
    standard_paragraph=TEXT,
    standard_number=TEXT,
    subpart=TEXT,
    paragraph_text=TEXT,
    subpart_title=TEXT,
    part_number=TEXT,
    standard_title=TEXT,
)

TABLE_SCHEMAS = {
    **DATASET_SCHEMAS,
    "standards": CATALOG_SCHEMA,
    "state_standards": CATALOG_SCHEMA,
    "gazetteer": build_schema(address=TEXT, lon=DOUBLE, lat=DOUBLE),
    "rule_pages": build_schema(url=TEXT, html=TEXT, fetched_at=TIMESTAMP),
    "landed_archives": build_schema(
        file_path=TEXT, landed_at=TIMESTAMP, file_bytes=BinaryType()
    ),
}

CITATION_KEY = ["activity_nr", "citation_id"]
