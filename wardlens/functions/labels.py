"""Fixed label tables and price lists used by the reports, streams and estimators.

The values are part of the product's published behaviour: dashboards show the
translated labels, and the three price lists feed three different calculations,
so they must stay separate.
"""

# English condition name -> dashboard (Vietnamese) label.
CONDITION_LABELS = {
    "Diabetes": "Tiểu đường",
    "Cancer": "Ung thư",
    "Asthma": "Hen suyễn",
    "Obesity": "Béo phì",
    "Arthritis": "Viêm khớp",
    "Hypertension": "Cao huyết áp",
}

# English admission type -> dashboard (Vietnamese) label.
ADMISSION_LABELS = {
    "Elective": "Tự nguyện",
    "Emergency": "Cấp cứu",
    "Urgent": "Khẩn cấp",
}

# Expected bill per translated condition label, used by the event stream.
STREAM_PRICES = {
    "Tiểu đường": 21450.0,
    "Ung thư": 71840.0,
    "Hen suyễn": 8620.0,
    "Béo phì": 18320.0,
    "Viêm khớp": 14610.0,
    "Cao huyết áp": 11980.0,
}

# Base price per English condition for the rule-based estimate.
ESTIMATE_BASE_PRICES = {
    "Diabetes": 21000.0,
    "Cancer": 72000.0,
    "Asthma": 8500.0,
    "Obesity": 16500.0,
    "Arthritis": 24000.0,
    "Hypertension": 14000.0,
}

# Base price per English condition for the dashboard's offline estimate.
FALLBACK_BASE_PRICES = {
    "Diabetes": 22000.0,
    "Cancer": 75000.0,
    "Asthma": 9000.0,
    "Obesity": 17000.0,
    "Arthritis": 25000.0,
    "Hypertension": 15000.0,
}

# Base price for a condition missing from a price list.
UNKNOWN_BASE_PRICE = 25000.0

# Dashboard chart order of the translated condition labels.
DASHBOARD_CONDITION_ORDER = [
    "Tiểu đường",
    "Ung thư",
    "Hen suyễn",
    "Béo phì",
    "Viêm khớp",
    "Cao huyết áp",
]

# Bill factors applied by the daily summary before its statistics.
CONDITION_BILL_FACTORS = {"Cancer": 1.8, "Asthma": 0.45}

# Upper-inclusive age band edges and the label beyond the last edge.
AGE_BAND_EDGES = (18, 35, 50, 65)

# Columns of the admissions table in declared order, with their SQL types.
ADMISSION_COLUMNS = [
    ("name", "string"),
    ("age", "int"),
    ("gender", "string"),
    ("blood_type", "string"),
    ("medical_condition", "string"),
    ("date_of_admission", "string"),
    ("doctor", "string"),
    ("hospital", "string"),
    ("insurance_provider", "string"),
    ("billing_amount", "double"),
    ("room_number", "int"),
    ("admission_type", "string"),
    ("discharge_date", "string"),
    ("medication", "string"),
    ("test_results", "string"),
]

# The text placed in every published event.
SECURITY_LABEL = "Confidential/Medical"
