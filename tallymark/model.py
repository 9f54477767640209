"""Reconciliation domain model: sides, status codes, file headers and the two feed specs.

A *posting* is a row in the bank's own general ledger (GL). A *line* is a row in a SWIFT statement sent by the bank
that holds the account. An *item* is either a posting or a line.
"""

from dataclasses import dataclass

GL = "NOSTRO_GL"
SWIFT = "NOSTRO_SWIFT"
SIDES = (GL, SWIFT)

# Labels assigned by the matchers.
MATCHED = "Matched"
UNMATCHED = "Unmatched"

# Consolidated ledger status codes, keyed by the names used in report columns.
LEDGER_STATUS = {"matched": "MATCHED", "unmatched": "UNMATCHED", "reversal": "Reversal"}

DEBIT = "Dr"
CREDIT = "Cr"

# Placeholder that senders use when a payment has no reference.
PLACEHOLDER_REFERENCE = "NONREF"

MONEY_TYPE = "decimal(28,4)"
TOTAL_TYPE = "decimal(38,4)"

# SQL predicates shared across operators.
IS_GL = f"side = '{GL}'"
IS_SWIFT = f"side = '{SWIFT}'"
IS_KNOWN_SIDE = f"side IN ('{GL}', '{SWIFT}')"
IS_OPEN = f"matching_rule = '{UNMATCHED}'"
HAS_STATUS = {
    name: f"matching_status = '{code}'" for name, code in LEDGER_STATUS.items()
}

# The three reference column pairs that can link a posting and a line to one payment: (posting column, line column).
REFERENCE_PAIRINGS = {
    1: ("trans_num", "transaction_ref"),
    2: ("external_tx_num", "institution_ref"),
    3: ("external_tx_num", "transaction_ref"),
}

# Column name to source file header, in file order. The spelling, including typos, matches the source systems.
GL_HEADERS = {
    "entity_id": "Nostro/Vostro/ Sett Entity ID",
    "entity_currency": "Nostro/Vostro/ Sett Entity Cur",
    "settle_date": "Val/Settle Date",
    "external_tx_num": "ExternalTxNum",
    "trade_verify": "MAPS_TRDVERIFY-IMPORT",
    "trade_remarks": "Trade Remarks 1",
    "cash_amt": "Cash Amt",
    "trans_num": "Trans Num",
    "feed_file_name": "FEED_FILE_NAME",
}
SWIFT_HEADERS = {
    "value_date": "Value Date",
    "entry_date": "Entry Date",
    "amount": "Amount",
    "transaction_id": "Transaction Id",
    "transaction_ref": "Transation Reference",
    "institution_ref": "Institution Reference",
    "customer_ref": "Custumer Reference",
    "description": "Description",
    "opening_balance": "Opening Balance",
    "opening_date": "Opening Balance Date",
    "opening_currency": "Opening Balance Currency",
    "page_start_balance": "Intermidiate start Balance",
    "page_start_date": "intermidiate Balance Date",
    "page_start_currency": "intermidiate Balance Currency",
    "page_end_balance": "intermidiate End Balance",
    "page_end_date": "intermidiate End Date",
    "page_end_currency": "intermidiate End Currency",
    "closing_balance": "Closing Balance",
    "closing_date": "Closing Balance Date",
    "closing_currency": "Closing Balance Currency",
    "nostro_account": "Nostro Account",
    "bank_transaction_ref": "Bank Transaction Reference",
    "information": "Information",
    "feed_file_name": "FEED_FILE_NAME",
    "currency_drcr": "Currency Dr/Cr",
}
MAPPING_HEADERS = {
    "account_name": "Account Name",
    "account_currency": "Account Currency",
    "account_number": "Account_Number",
    "swift_code": "Swift Code",
    "entity_id": "Sierra Account Numbers",
    "country": "Country",
    "recon_name": "ReconName",
    "recon_id": "Reconid",
    "recon_process": "ReconProcess",
    "source_system": "Source",
    "closing_balance": "ClosingBalance",
    "account_name_curr": "Account Name Curr",
    "acc_num": "Acc_Num",
}
LEDGER_HEADERS = {
    "gl_name": "GL_NAME",
    "gl_number": "GL_NUMBER",
    "side": "SOURCE",
    "executed_at": "EXECUTION_DATE_TIME",
    "currency": "CURRENCY",
    "statement_date": "EXECUTION_STATEMENTDATE",
    "dc_amount": "DC_AMOUNT",
    "drcr_ind": "Dr/Cr Ind",
    "total_debit": "Total Debit",
    "total_credit": "Total Credit",
    "carry_forward": "CARRY_FORWARD",
    "matching_status": "MATCHING_STATUS",
    "ageing": "AGEING",
}
DELIVERY_HEADERS = {
    "gl": GL_HEADERS,
    "swift": SWIFT_HEADERS,
    "mapping": MAPPING_HEADERS,
}
# Open item exports combine all of the above. Merge order matters: entity_id must use the mapping's header.
EXPORT_HEADERS = SWIFT_HEADERS | GL_HEADERS | MAPPING_HEADERS | LEDGER_HEADERS

# Mapping columns added to each feed row during enrichment.
ACCOUNT_DETAIL_COLUMNS = (
    "account_name",
    "account_currency",
    "account_number",
    "swift_code",
    "country",
)


@dataclass(frozen=True, eq=False)
class FeedSpec:
    """Maps logical fields to a feed's column names, so the same code can process both sides."""

    name: str
    side: str
    table: str
    id: str
    account_key: str
    mapping_key: str
    amount: str
    value_date: str
    narrative: str
    headers: dict[str, str]


GL_FEED = FeedSpec(
    name="gl",
    side=GL,
    table="gl_feed",
    id="gl_id",
    account_key="entity_id",
    mapping_key="entity_id",
    amount="cash_amt",
    value_date="settle_date",
    narrative="trade_remarks",
    headers=GL_HEADERS,
)
SWIFT_FEED = FeedSpec(
    name="swift",
    side=SWIFT,
    table="swift_feed",
    id="swift_id",
    account_key="nostro_account",
    mapping_key="account_number",
    amount="amount",
    value_date="value_date",
    narrative="description",
    headers=SWIFT_HEADERS,
)
FEEDS = (GL_FEED, SWIFT_FEED)
