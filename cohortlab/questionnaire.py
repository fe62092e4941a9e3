"""Table column names and CSV header names for the screening questionnaire."""

ANSWERS = tuple(f"a{question}_score" for question in range(1, 11))
ANSWER_MEANS = {answer: answer.replace("_score", "_mean") for answer in ANSWERS}
LABEL = "class_asd"

# Table column -> CSV header name, in questionnaire order.
CSV_NAMES = {
    **{answer: answer.title() for answer in ANSWERS},
    "age": "age",
    "gender": "gender",
    "ethnicity": "ethnicity",
    "jundice": "jundice",
    "is_autistic": "is_autistic",
    "screening_score": "screening_score",
    "pdd_parent": "PDD_parent",
    LABEL: "Class/ASD",
}
CSV_LABEL = CSV_NAMES[LABEL]
FACTOR_PREFIX = "Factor_"

KNOWN_COLUMNS = tuple(CSV_NAMES)
FEATURES = tuple(name for name in KNOWN_COLUMNS if name != LABEL)

# Feature types declared by the form. FeatureEncoder.fit ignores these and infers each type from the data.
NUMERIC_FEATURES = (*ANSWERS, "age", "screening_score", "pdd_parent")
CATEGORICAL_FEATURES = ("gender", "ethnicity", "jundice", "is_autistic")
FLAG_FEATURES = (*ANSWERS, "is_autistic", "pdd_parent")
