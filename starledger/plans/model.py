"""The banking model's data: domain lists, code maps, thresholds and table names.

These values define the business rules, so they are kept together here as
plain data; the generic rules in ``starledger.functions`` apply them.
"""

from __future__ import annotations

import datetime as dt

# Default load date and "as of" date for ages.
DEFAULT_PROCESS_DATE = dt.date(2025, 10, 30)
INSERTED_BY = "ETL_SYSTEM"

# Raw extract names, and the short table names used by audits and gold.
RAW_TABLES = {
    "customer": "bank_customers",
    "account": "bank_accounts",
    "employee": "bank_employees",
    "branch": "bank_branches",
    "product": "bank_products",
    "channel": "bank_channels",
    "time": "bank_calendar",
    "fact": "bank_transactions",
}
TABLE_ORDER = ["customer", "account", "employee", "branch", "product", "channel", "time", "fact"]

# The source_system stamp of each silver table.
SOURCE_SYSTEMS = {
    "customer": "customer_table",
    "account": "account_table",
    "employee": "employee_table",
    "branch": "branch_table",
    "product": "product_table",
    "channel": "channel_table",
    "time": "time_table",
    "fact": "fact_table",
}

# Tables whose raw columns holding nulls are archived at load time.
ARCHIVED_TABLES = {"account": "account_id", "employee": "employee_id", "product": "product_id", "time": "time_id"}

# --- customer -------------------------------------------------------------
CUSTOMER_MIDDLE_NAMES = ["Kumar", "Singh", "Raj", "Dev", "Mohan", "Lal", "Shankar", "Ravi", "Suresh", "Gopal"]
DEFAULT_MIDDLE_NAME = "Kumar"
GENDERS = ["M", "F", "O"]
UNKNOWN_GENDER = "U"
EMAIL_PATTERN = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"
PHONE_PATTERN = r"\+91[7-9][0-9]{9}"
POSTAL_CODE_PATTERN = r"[0-9]{6}"
CUSTOMER_STATES = [
    "Maharashtra", "Karnataka", "Tamil Nadu", "Delhi", "Gujarat",
    "West Bengal", "Uttar Pradesh", "Punjab", "Rajasthan", "Telangana",
]
DEFAULT_COUNTRY = "India"
MARITAL_STATUSES = ["Single", "Married", "Divorced", "Widowed"]
# Languages spoken, by the customer's cleansed state.
LANGUAGES_BY_STATE = {
    "Maharashtra": "Marathi, Hindi, English",
    "Karnataka": "Kannada, Hindi, English",
    "Tamil Nadu": "Tamil, English, Hindi",
    "Delhi": "Hindi, English, Punjabi",
}
DEFAULT_LANGUAGES = "Hindi, English"
CUSTOMER_STATUSES = ["Active", "Inactive", "Suspended"]

# --- account --------------------------------------------------------------
ACCOUNT_TYPE_CODES = {"SAV": "Savings", "CUR": "Current", "FD": "Fixed Deposit", "RD": "Recurring Deposit"}
ACCOUNT_SUBTYPES = ["Regular", "Premium", "Senior Citizen", "Student"]
DEFAULT_CURRENCY = "INR"
ACCOUNT_STATUSES = ["Active", "Closed", "Dormant", "Frozen"]
# Minimum balance imposed by the (recoded) account type.
MINIMUM_BALANCE_BY_TYPE = {"Savings": 1000.0, "Current": 5000.0}
ACCOUNT_INTEREST_RANGE = (0.0, 50.0)
YES_NO = ["Y", "N"]
INACTIVE_ACCOUNT_STATUSES = ["Dormant", "Closed", "Frozen"]

# --- employee -------------------------------------------------------------
EMPLOYEE_MIDDLE_NAMES = ["Kumar", "Singh", "Raj", "Dev", "Mohan", "Lal"]
DESIGNATIONS = ["Manager", "Assistant Manager", "Clerk", "Officer", "Executive"]
DEFAULT_DESIGNATION = "Officer"
DEPARTMENTS = ["Finance", "Operations", "IT", "HR", "Risk", "Credit"]
DEFAULT_DEPARTMENT = "Operations"
EMPLOYEE_STATUSES = ["Active", "Inactive", "On Leave"]
PERFORMANCE_RANGE = (1.0, 5.0)
DEFAULT_PERFORMANCE = 3.0

# --- branch ---------------------------------------------------------------
BRANCH_TYPES = ["Main", "Sub", "Extension"]
DEFAULT_BRANCH_TYPE = "Sub"
# Region of each raw state name.
REGIONS = {
    "West": ["Maharashtra", "Gujarat", "Goa"],
    "South": ["Karnataka", "Tamil Nadu", "Kerala", "Andhra Pradesh", "Telangana"],
    "North": ["Delhi", "Punjab", "Haryana", "Uttar Pradesh", "Rajasthan", "Uttarakhand"],
    "East": ["West Bengal", "Odisha", "Bihar", "Jharkhand"],
    "Central": ["Madhya Pradesh", "Chhattisgarh"],
    "North East": ["Assam", "Meghalaya", "Manipur", "Tripura"],
}
DEFAULT_REGION = "Other"
ZONES = ["North", "South", "East", "West"]
DEFAULT_ZONE = "Central"
BRANCH_STATES = ["Maharashtra", "Karnataka", "Tamil Nadu", "Delhi", "Gujarat"]
UNKNOWN_STATE = "Unknown"
# Postal code of the head post office of each cleansed city name.
POSTAL_CODE_BY_CITY = {
    "Mumbai": "400001",
    "Pune": "411001",
    "Bangalore": "560001",
    "Chennai": "600001",
    "Delhi": "110001",
    "New Delhi": "110001",
    "Ahmedabad": "380001",
    "Kolkata": "700001",
    "Hyderabad": "500001",
    "Jaipur": "302001",
}
BRANCH_STATUSES = ["Active", "Closed", "Under Maintenance"]
COMPLIANCE_RATINGS = ["A", "B", "C"]
DEFAULT_COMPLIANCE_RATING = "B"

# --- product --------------------------------------------------------------
PRODUCT_CATEGORIES = ["Deposits", "Loans", "Cards", "Insurance"]
DEFAULT_PRODUCT_CATEGORY = "General"
PRODUCT_INTEREST_RANGE = (0.0, 100.0)
PRODUCT_STATUSES = ["Active", "Discontinued"]
RISK_CATEGORIES = ["Low", "Medium", "High"]
DEFAULT_RISK_CATEGORY = "Medium"
APPROVAL_PREFIX = "RBI/"

# --- channel --------------------------------------------------------------
CHANNEL_TYPES = ["Physical", "Digital", "Assisted"]
DEFAULT_CHANNEL_TYPE = "Digital"
CHANNEL_CATEGORIES = ["ATM", "Branch", "Mobile Banking", "Internet Banking"]
DEFAULT_CHANNEL_CATEGORY = "Other"
SECURITY_LEVELS = ["High", "Medium", "Low"]
DEFAULT_SECURITY_LEVEL = "Medium"
CHANNEL_STATUSES = ["Active", "Inactive", "Maintenance"]
SUCCESS_RATE_RANGE = (0.0, 100.0)

# --- calendar -------------------------------------------------------------
# Fixed-date national and observance days, as MM-dd.
FIXED_HOLIDAYS = ["01-26", "03-08", "08-15", "10-02", "10-24", "11-12", "12-25"]
FISCAL_YEAR_START_MONTH = 4
NO_HOLIDAY = "No Holiday"

# --- transaction ----------------------------------------------------------
RISK_SCORE_RANGE = (0.0, 10.0)
DEFAULT_RISK_SCORE = 5.0
HIGH_VALUE_AMOUNT = 100000
RISKY_SCORE = 7

# --- gold bands -----------------------------------------------------------
AGE_CUTS = [25, 40, 60]
AGE_GROUPS = ["Young Adult", "Adult", "Middle Aged", "Senior Citizen"]
INCOME_CUTS = [300000, 1000000, 5000000]
INCOME_SEGMENTS = ["Low", "Medium", "High", "Very High"]
BRANCH_SIZE_CUTS = [20, 50]
BRANCH_SIZES = ["Small", "Medium", "Large"]
HEALTHY = "Healthy"
BELOW_MINIMUM = "Below Minimum"
DAYS_PER_YEAR = 365

# --- mart bands -----------------------------------------------------------
# Yearly spend tiers of customer behaviour, highest first.
VALUE_TIER_CUTS = [5000000, 1000000, 500000]
VALUE_TIERS = ["Platinum", "Gold", "Silver", "Bronze"]
# Lifetime value tiers, highest first.
LIFETIME_TIER_CUTS = [100000, 50000, 10000]
LIFETIME_TIERS = ["VIP", "Premium", "Gold", "Standard"]
DAYS_PER_MONTH = 30
