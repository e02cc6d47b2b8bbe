"""Declared schemas of the stored tables and of derived row sets.

Every reader conforms its input to one of these, so operators always see typed
columns, even for empty or older files that lack a column.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

CONDITION = T.StructType(
    [
        T.StructField("field", T.StringType()),
        T.StructField("operator", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)
ACTION = T.StructType(
    [
        T.StructField("action_type", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)
CONDITIONS = T.ArrayType(CONDITION)
ACTIONS = T.ArrayType(ACTION)

LEDGER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("payee", T.StringType()),
        T.StructField("notes", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("category", T.StringType()),
        T.StructField("is_categorized", T.BooleanType()),
        T.StructField("is_transfer", T.BooleanType()),
        T.StructField("transfer_account_id", T.LongType()),
        T.StructField("imported_id", T.StringType()),
        T.StructField("import_session_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

OVERRIDES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("is_categorized", T.BooleanType()),
        T.StructField("category_source", T.StringType()),
        T.StructField("is_transfer", T.BooleanType()),
        T.StructField("transfer_account_id", T.LongType()),
    ]
)

LABEL_EDITS = T.StructType(
    [
        T.StructField("edit_id", T.LongType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("edited_at", T.TimestampNTZType()),
        T.StructField("category", T.StringType()),
        T.StructField("category_source", T.StringType()),
        T.StructField("is_categorized", T.BooleanType()),
        T.StructField("is_transfer", T.BooleanType()),
        T.StructField("transfer_account_id", T.LongType()),
        T.StructField("new_account_id", T.LongType()),
        T.StructField("new_date", T.DateType()),
        T.StructField("new_payee", T.StringType()),
        T.StructField("new_notes", T.StringType()),
        T.StructField("new_amount", MONEY),
    ]
)

ACCOUNTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("bank", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("iban", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

CATEGORIES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("parent_category", T.StringType()),
        T.StructField("color", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

RULES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("priority", T.IntegerType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("match_type", T.StringType()),
        T.StructField("conditions", CONDITIONS),
        T.StructField("actions", ACTIONS),
        T.StructField("conditions_json", T.StringType()),
        T.StructField("actions_json", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

IMPORT_LOG = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("filename", T.StringType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("bank_format", T.StringType()),
        T.StructField("import_date", T.TimestampNTZType()),
        T.StructField("total_count", T.LongType()),
        T.StructField("imported_count", T.LongType()),
        T.StructField("duplicate_count", T.LongType()),
        T.StructField("categorized_count", T.LongType()),
        T.StructField("file_hash", T.StringType()),
    ]
)

STATEMENT_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("bank_format", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("content", T.BinaryType()),
    ]
)

MODEL_REPLIES = T.StructType(
    [
        T.StructField("reply_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("model", T.StringType()),
        T.StructField("response_text", T.StringType()),
    ]
)

SAVED_DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("saved_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

# Parsed booking rows of a statement file.
STATEMENT_ROWS = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("row_pos", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("payee", T.StringType()),
        T.StructField("notes", T.StringType()),
        T.StructField("amount", MONEY),
    ]
)

# Stored table name -> declared schema.
TABLES = {
    "ledger": LEDGER,
    "ledger_overrides": OVERRIDES,
    "label_edits": LABEL_EDITS,
    "bank_accounts": ACCOUNTS,
    "category_tree": CATEGORIES,
    "category_rules": RULES,
    "import_log": IMPORT_LOG,
    "statement_files": STATEMENT_FILES,
    "model_replies": MODEL_REPLIES,
    "saved_documents": SAVED_DOCUMENTS,
}
