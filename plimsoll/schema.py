"""Column names and types for the passenger tables and their derived features."""

ID = "passenger_id"
LABEL = "survived"
PREDICTION = "survived_predicted"
PROBABILITY = "survival_probability"

PASSENGER_TYPES = {
    "passenger_id": "bigint",
    "survived": "int",
    "pclass": "int",
    "full_name": "string",
    "sex": "string",
    "age": "double",
    "sibsp": "int",
    "parch": "int",
    "ticket": "string",
    "fare": "double",
    "cabin": "string",
    "embarked": "string",
}
PASSENGER_COLUMNS = tuple(PASSENGER_TYPES)

# Header names of the same twelve columns in the source CSV files.
MANIFEST_HEADER = (
    "PassengerId",
    "Survived",
    "Pclass",
    "Name",
    "Sex",
    "Age",
    "SibSp",
    "Parch",
    "Ticket",
    "Fare",
    "Cabin",
    "Embarked",
)

RAW_NUMERIC_COLUMNS = ("pclass", "age", "sibsp", "parch", "fare")
QUANTITATIVE_COLUMNS = ("age", "fare", "sibsp", "parch")

# Passengers who share this composite key are assumed to belong to the same family.
FAMILY_KEY = ("fare", "parch", "sibsp")

FEATURES = (
    "pclass",
    "sex",
    "age",
    "sibsp",
    "parch",
    "fare",
    "embarked",
    "family_size",
    "is_alone",
    "age_group",
    "fare_group",
    "cabin_letter",
    "ticket_first_char",
    "age_sex",
    "name_length",
    "class_sex",
    "family_survival",
    "fare_per_person",
    "age_class",
)
TEXT_FEATURES = (
    "sex",
    "embarked",
    "age_group",
    "fare_group",
    "cabin_letter",
    "ticket_first_char",
    "age_sex",
    "class_sex",
)
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in TEXT_FEATURES)

# Model inputs: categorical features are one-hot encoded, and the rest are passed as numeric values.
CATEGORICAL_INPUTS = (
    "sex",
    "embarked",
    "family_size",
    "is_alone",
    "age_group",
    "fare_group",
    "cabin_letter",
    "ticket_first_char",
    "age_sex",
    "class_sex",
)
NUMERIC_INPUTS = (
    *QUANTITATIVE_COLUMNS,
    "pclass",
    "name_length",
    "family_survival",
    "fare_per_person",
    "age_class",
)

_UNLABELLED_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in PASSENGER_TYPES.items() if name != LABEL
)
BOOKING_SCHEMA = (
    f"message_id bigint, sent_at timestamp, received_at timestamp, {_UNLABELLED_SCHEMA}"
)
OUTCOME_SCHEMA = (
    "report_id bigint, reported_at timestamp, received_at timestamp, "
    "passenger_id bigint, survived int"
)
MANIFEST_LINE_SCHEMA = "line_id bigint, file_name string, line_no int, line_text string"
