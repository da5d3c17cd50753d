"""Schemas for the source and output tables, and model feature names."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def text_schema(names: Iterable[str]) -> StructType:
    return schema_of(**dict.fromkeys(names, TEXT))


def types_of(schema: StructType) -> dict[str, DataType]:
    return {field.name: field.dataType for field in schema}


LEDGER = "loan_ledger"
ATTRIBUTES = "applicant_attributes"
FINANCIALS = "applicant_financials"
CLICKSTREAM = "clickstream"
SOURCES = (LEDGER, ATTRIBUTES, FINANCIALS, CLICKSTREAM)

MEASURES = [f"fe_{i}" for i in range(1, 21)]

_LOAN_COLUMNS = dict(
    loan_id=TEXT,
    customer_id=TEXT,
    loan_start_date=DATE,
    tenure=INT,
    installment_num=INT,
    loan_amt=DOUBLE,
    due_amt=DOUBLE,
    paid_amt=DOUBLE,
    overdue_amt=DOUBLE,
    balance=DOUBLE,
    snapshot_date=DATE,
)
_CLICK_COLUMNS = dict(
    customer_id=TEXT, snapshot_date=DATE, **dict.fromkeys(MEASURES, INT)
)

RAW_SCHEMAS = {
    LEDGER: schema_of(**_LOAN_COLUMNS, received_at=TIMESTAMP),
    ATTRIBUTES: schema_of(
        customer_id=TEXT,
        customer_name=TEXT,
        age=TEXT,
        ssn=TEXT,
        occupation=TEXT,
        snapshot_date=DATE,
        received_at=TIMESTAMP,
    ),
    FINANCIALS: schema_of(
        customer_id=TEXT,
        annual_income=TEXT,
        monthly_inhand_salary=DOUBLE,
        num_bank_accounts=INT,
        num_credit_card=INT,
        interest_rate=INT,
        num_of_loan=TEXT,
        type_of_loan=TEXT,
        delay_from_due_date=INT,
        num_of_delayed_payment=TEXT,
        changed_credit_limit=TEXT,
        num_credit_inquiries=INT,
        credit_mix=TEXT,
        outstanding_debt=TEXT,
        credit_utilization_ratio=DOUBLE,
        credit_history_age=TEXT,
        payment_of_min_amount=TEXT,
        total_emi_per_month=DOUBLE,
        amount_invested_monthly=TEXT,
        payment_behaviour=TEXT,
        monthly_balance=TEXT,
        snapshot_date=DATE,
        received_at=TIMESTAMP,
    ),
    CLICKSTREAM: schema_of(**_CLICK_COLUMNS, received_at=TIMESTAMP),
    "attribute_feed": schema_of(line_id=LONG, file_name=TEXT, line_text=TEXT),
    "score_log": schema_of(
        model_id=TEXT,
        model_name=TEXT,
        customer_id=TEXT,
        snapshot_date=DATE,
        score=DOUBLE,
        scored_at=TIMESTAMP,
    ),
    "model_bank": schema_of(
        model_name=TEXT,
        model_type=TEXT,
        train_date=DATE,
        auc_train=DOUBLE,
        auc_test=DOUBLE,
        auc_oot=DOUBLE,
        hp_params=TEXT,
        intercept=DOUBLE,
    ),
    "model_columns": schema_of(
        column_id=LONG,
        model_name=TEXT,
        feature=TEXT,
        category=TEXT,
        fill_value=DOUBLE,
        center=DOUBLE,
        spread=DOUBLE,
        weight=DOUBLE,
    ),
    "model_trees": schema_of(
        model_name=TEXT,
        tree_no=INT,
        node_no=INT,
        column_id=LONG,
        threshold=DOUBLE,
        leaf_value=DOUBLE,
    ),
    "model_approvals": schema_of(train_date=DATE, approved_on=DATE),
}

# No silver table needs these source columns, so extracts may omit them.
OPTIONAL_COLUMNS = frozenset({"customer_name", "ssn", "received_at"})

SILVER_SCHEMAS = {
    LEDGER: schema_of(
        **_LOAN_COLUMNS,
        mob=INT,
        installments_missed=INT,
        first_missed_date=DATE,
        dpd=INT,
    ),
    ATTRIBUTES: schema_of(
        customer_id=TEXT, age=INT, occupation=TEXT, snapshot_date=DATE
    ),
    FINANCIALS: schema_of(
        customer_id=TEXT,
        annual_income=DOUBLE,
        monthly_inhand_salary=DOUBLE,
        num_bank_accounts=INT,
        num_credit_card=INT,
        interest_rate=INT,
        num_of_loan=INT,
        delay_from_due_date=INT,
        num_of_delayed_payment=INT,
        changed_credit_limit=DOUBLE,
        num_credit_inquiries=INT,
        credit_mix=TEXT,
        outstanding_debt=DOUBLE,
        credit_utilization_ratio=DOUBLE,
        payment_of_min_amount=TEXT,
        total_emi_per_month=DOUBLE,
        amount_invested_monthly=DOUBLE,
        payment_behaviour=TEXT,
        monthly_balance=DOUBLE,
        credit_history_months=INT,
        num_loan_types=INT,
        snapshot_date=DATE,
    ),
    CLICKSTREAM: schema_of(**_CLICK_COLUMNS),
}

_FINANCIAL_NUMERIC_TYPES = {
    name: data_type
    for name, data_type in types_of(SILVER_SCHEMAS[FINANCIALS]).items()
    if data_type in (INT, DOUBLE)
}
_RATIO_TYPES = dict(
    debt_to_income=DOUBLE,
    emi_to_salary=DOUBLE,
    loans_per_credit_year=DOUBLE,
    num_credit_products=INT,
)

TEXT_FEATURES = [
    "occupation",
    "credit_mix",
    "payment_of_min_amount",
    "payment_behaviour",
]
FINANCIAL_NUMERIC_FEATURES = list(_FINANCIAL_NUMERIC_TYPES)
MEASURE_MEANS = [f"{measure}_mean" for measure in MEASURES]
MEASURE_STDDEVS = [f"{measure}_std" for measure in MEASURES]
LATEST_MEASURES = [f"{measure}_latest" for measure in MEASURES]
CREDIT_RATIOS = list(_RATIO_TYPES)
PROFILE_FEATURES = ["age", *TEXT_FEATURES, *FINANCIAL_NUMERIC_FEATURES]

_FEATURE_TYPES = {
    "age": INT,
    **dict.fromkeys(TEXT_FEATURES, TEXT),
    **_FINANCIAL_NUMERIC_TYPES,
    **dict.fromkeys(MEASURE_MEANS + MEASURE_STDDEVS, DOUBLE),
    **dict.fromkeys(LATEST_MEASURES, INT),
    "has_clickstream": INT,
    **_RATIO_TYPES,
}
FEATURES = list(_FEATURE_TYPES)
NUMERIC_FEATURES = [feature for feature in FEATURES if feature not in TEXT_FEATURES]

FEATURE_STORE_SCHEMA = schema_of(customer_id=TEXT, snapshot_date=DATE, **_FEATURE_TYPES)
LABEL_STORE_SCHEMA = schema_of(
    loan_id=TEXT, customer_id=TEXT, label=INT, label_def=TEXT, snapshot_date=DATE
)

PREDICTIONS_SCHEMA = schema_of(
    model_id=TEXT,
    customer_id=TEXT,
    snapshot_date=DATE,
    model_name=TEXT,
    model_predictions=DOUBLE,
)
MONITORING_SCHEMA = schema_of(
    model_id=TEXT,
    snapshot_date=DATE,
    model_name=TEXT,
    cohort_application_month=DATE,
    n_labels_matured=LONG,
    auc=DOUBLE,
    gini=DOUBLE,
    actual_default_rate=DOUBLE,
    avg_predicted_prob=DOUBLE,
    n_scored_this_month=LONG,
    avg_score_this_month=DOUBLE,
    psi_vs_deployment=DOUBLE,
    auc_oot_at_training=DOUBLE,
    auc_drop=DOUBLE,
    status=TEXT,
)

# Column names already used by tables, training or scoring. New source columns can't reuse them.
_RESERVED_COLUMNS = {
    *(name for source in SOURCES for name in RAW_SCHEMAS[source].names),
    *FEATURE_STORE_SCHEMA.names,
    *LABEL_STORE_SCHEMA.names,
    *PREDICTIONS_SCHEMA.names,
    *"application_date label_snapshot_date has_features period split fold row_no stratum draw rank group_size".split(),
    *"n_test n_bad n_good score band champion_name missing_source side name".split(),
}


def find_undeclared_columns(columns: Iterable[str]) -> list[str]:
    """Return columns that aren't declared or reserved. Those from financials propagate to features and models."""
    return [name for name in columns if name not in _RESERVED_COLUMNS]
