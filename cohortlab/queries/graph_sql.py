"""DuckDB reference SQL for the knowledge graph lookups and audits."""

from cohortlab.queries.shared_sql import IS_HEADER, parse_number, trim_whitespace
from cohortlab.vocabulary import OWL, RDF, RDFS, SCREENING, XSD

_GRAPH_CTES = f"""RECURSIVE
statements AS (
    SELECT DISTINCT subj, pred, obj, is_iri, if(is_iri, NULL, coalesce(datatype, '{XSD}string')) AS datatype
    FROM (FROM kg_schema UNION ALL BY NAME FROM kg_triples)),
links AS (FROM statements WHERE is_iri),
typings AS (SELECT subj AS entity, obj AS stated FROM links WHERE pred = '{RDF}type'),
ancestry(stated, class, path) AS (
    SELECT DISTINCT stated, stated, [stated] FROM typings
    UNION ALL
    SELECT stated, obj, list_append(path, obj) FROM ancestry JOIN links ON subj = class
    WHERE pred = '{RDFS}subClassOf' AND obj NOT IN path),
members AS (
    SELECT class, entity, min(len(path) - 1)::INT AS min_depth
    FROM typings JOIN ancestry USING (stated) GROUP BY class, entity),
chains(head, cell) AS (
    SELECT obj, obj FROM links WHERE pred IN ('{OWL}oneOf', '{OWL}members')
    UNION
    SELECT head, obj FROM chains JOIN links ON subj = cell WHERE pred = '{RDF}rest'),
items AS (SELECT head, obj AS item, is_iri FROM chains JOIN statements ON subj = cell WHERE pred = '{RDF}first'),
truths AS (
    SELECT DISTINCT subj, pred, obj IN ('true', '1') AS truth FROM statements
    WHERE datatype = '{XSD}boolean' AND obj IN ('true', '1', 'false', '0')),
patients AS (SELECT entity AS patient FROM members WHERE class = '{SCREENING}paziente'),
sittings AS (
    SELECT patient, obj AS test FROM patients JOIN links ON subj = patient
    WHERE pred = '{SCREENING}did_test' AND obj IN (SELECT entity FROM members WHERE class = '{SCREENING}test'))"""


def _local_name(iri: str) -> str:
    return f"regexp_extract({iri}, '[^#/]*$')"


def _entities_of_owl_type(type_name: str) -> str:
    return f"(SELECT entity FROM typings WHERE stated = '{OWL}{type_name}')"


KG_SCHEMA_TERMS = f"""
WITH {_GRAPH_CTES},
terms AS (
    SELECT CASE stated WHEN '{OWL}Class' THEN 'class' WHEN '{OWL}ObjectProperty' THEN 'object_property'
                       WHEN '{OWL}DatatypeProperty' THEN 'data_property' END AS kind, entity AS term
    FROM typings WHERE kind IS NOT NULL AND NOT starts_with(entity, '_:'))
SELECT kind, term, {_local_name("term")} AS local_name,
       if(kind = 'class', (SELECT count(*) FROM typings WHERE stated = term),
          (SELECT count(*) FROM statements WHERE pred = term)) AS n_uses
FROM terms"""

KG_CLASS_MEMBERS = f"""
WITH {_GRAPH_CTES}
SELECT {_local_name("class")} AS class_name, entity, {_local_name("entity")} AS local_name, min_depth
FROM members WHERE class IN ('{SCREENING}paziente', '{SCREENING}test', '{SCREENING}domanda')"""

KG_PATIENTS_WITH_TEST = f"""
WITH {_GRAPH_CTES} SELECT patient, {_local_name("patient")} AS local_name, count(*) AS n_tests
FROM sittings GROUP BY patient"""

KG_FLAGGED_PATIENTS = f"""
WITH {_GRAPH_CTES}
SELECT patient, {_local_name("patient")} AS local_name, patient IN (SELECT patient FROM sittings) AS took_test
FROM patients WHERE patient IN (SELECT subj FROM truths WHERE pred = '{SCREENING}isAutistic' AND truth)"""

KG_FLAGGED_AND_TESTED = (
    f"SELECT patient, local_name FROM ({KG_FLAGGED_PATIENTS}) WHERE took_test"
)

KG_ANSWER_MEANS = f"""
WITH {_GRAPH_CTES},
sole AS (FROM truths QUALIFY count(*) OVER (PARTITION BY subj, pred) = 1)
SELECT flag.truth AS is_autistic, numbered.obj AS question, count(*) AS n_answers,
       count(*) FILTER (reply.truth) AS n_yes, n_yes / n_answers AS yes_share
FROM sittings
JOIN sole flag ON flag.subj = patient AND flag.pred = '{SCREENING}isAutistic'
JOIN links asks ON asks.subj = test AND asks.pred = '{SCREENING}has_question'
JOIN members ON entity = asks.obj AND class = '{SCREENING}domanda'
JOIN sole reply ON reply.subj = asks.obj AND reply.pred = '{SCREENING}Risposta'
JOIN statements numbered
     ON numbered.subj = asks.obj AND numbered.pred = '{SCREENING}NumQuestion' AND NOT numbered.is_iri
GROUP BY 1, 2"""

KG_DOMAIN_RANGE_AUDIT = f"""
WITH {_GRAPH_CTES},
uses AS (
    SELECT 'domain' AS side, fact.pred, axiom.obj AS class, fact.subj AS entity, true AS linked
    FROM statements fact JOIN links axiom ON axiom.subj = fact.pred AND axiom.pred = '{RDFS}domain'
    UNION ALL
    SELECT 'range', fact.pred, axiom.obj, fact.obj, fact.is_iri
    FROM statements fact JOIN links axiom ON axiom.subj = fact.pred AND axiom.pred = '{RDFS}range'
    WHERE fact.pred IN {_entities_of_owl_type("ObjectProperty")})
SELECT side, pred, class AS expected_class, entity, count(*) AS n_statements
FROM uses LEFT JOIN members USING (class, entity) WHERE min_depth IS NULL OR NOT linked GROUP BY ALL"""

KG_LITERAL_AUDIT = f"""
WITH {_GRAPH_CTES},
lists AS (SELECT subj AS wanted, obj AS head FROM links WHERE pred = '{OWL}oneOf'),
ranges AS (
    SELECT subj AS pred, obj AS wanted, obj IN (SELECT wanted FROM lists) AS listed FROM links
    WHERE links.pred = '{RDFS}range' AND subj IN {_entities_of_owl_type("DatatypeProperty")}),
judged AS (
    SELECT subj, pred, obj, datatype, CASE
        WHEN statements.is_iri THEN 'not_literal'
        WHEN listed THEN CASE WHEN datatype <> '{XSD}string' THEN 'wrong_datatype'
                              WHEN item IS NULL THEN 'not_allowed' END
        WHEN ranges.wanted = '{XSD}nonNegativeInteger' THEN CASE
            WHEN datatype NOT IN (ranges.wanted, '{XSD}positiveInteger', '{XSD}integer') THEN 'wrong_datatype'
            WHEN NOT regexp_full_match(obj, '[+-]?[0-9]+') THEN 'bad_value'
            WHEN TRY_CAST(obj AS DOUBLE) < (datatype = '{XSD}positiveInteger')::INT THEN 'bad_value' END
        WHEN datatype <> ranges.wanted THEN 'wrong_datatype'
        WHEN datatype = '{XSD}boolean' AND obj NOT IN ('true', 'false', '1', '0') THEN 'bad_value' END AS reason
    FROM statements JOIN ranges USING (pred)
    LEFT JOIN (FROM lists JOIN items USING (head)) allowed ON allowed.wanted = ranges.wanted AND item = obj
    WHERE listed OR ranges.wanted IN ('{XSD}string', '{XSD}boolean', '{XSD}nonNegativeInteger'))
SELECT DISTINCT * FROM judged WHERE reason IS NOT NULL"""

KG_RELATION_AUDIT = f"""
WITH {_GRAPH_CTES}
SELECT 'self_loop' AS violation, pred, subj AS entity_a, obj AS entity_b FROM links
WHERE subj = obj AND (pred IN {_entities_of_owl_type("IrreflexiveProperty")} OR pred IN {_entities_of_owl_type("AsymmetricProperty")})
UNION ALL
SELECT 'two_way', there.pred, there.subj, there.obj
FROM links there JOIN links back ON there.pred = back.pred AND there.subj = back.obj AND there.obj = back.subj
WHERE there.subj < there.obj AND there.pred IN {_entities_of_owl_type("AsymmetricProperty")}"""

KG_DISJOINT_AUDIT = f"""
WITH {_GRAPH_CTES},
listed AS (
    SELECT entity, head, class FROM members JOIN items ON item = class AND is_iri
    WHERE head IN (SELECT obj FROM links WHERE pred = '{OWL}members' AND subj IN {_entities_of_owl_type("AllDisjointClasses")}))
SELECT DISTINCT entity, a.class AS class_a, b.class AS class_b
FROM listed a JOIN listed b USING (entity, head) WHERE a.class < b.class"""


def _unique_value_or_null(expr: str, condition: str) -> str:
    return f"if(count(DISTINCT {expr}) FILTER ({condition}) = 1, min({expr}) FILTER ({condition}), NULL)"


def _attribute_value(expr: str, property_name: str) -> str:
    return _unique_value_or_null(expr, f"pred = '{SCREENING}{property_name}'")


_BOOLEAN_AS_INT = f"if(datatype = '{XSD}boolean' AND obj IN ('true', '1', 'false', '0'), (obj IN ('true', '1'))::INT, NULL)"

KG_SCREENING_TABLE = f"""
WITH {_GRAPH_CTES},
replies AS (
    SELECT asks.subj AS test, [{", ".join(_unique_value_or_null("truth::INT", f"question = {q}") for q in range(1, 11))}] AS given
    FROM links asks
    JOIN members ON entity = asks.obj AND class = '{SCREENING}domanda'
    JOIN truths ON truths.subj = asks.obj AND truths.pred = '{SCREENING}Risposta'
    JOIN (SELECT subj, {parse_number("obj")} AS question FROM statements WHERE pred = '{SCREENING}NumQuestion' AND NOT is_iri)
         numbered ON numbered.subj = asks.obj
    WHERE asks.pred = '{SCREENING}has_question' GROUP BY 1),
attributes AS (
    SELECT subj AS patient, {_attribute_value(parse_number("obj"), "Age")} AS age, {_attribute_value("obj", "Gender")} AS gender,
           {_attribute_value("obj", "Etnia")} AS ethnicity, {_attribute_value(_BOOLEAN_AS_INT, "Ittero")} AS jundice,
           {_attribute_value(_BOOLEAN_AS_INT, "isAutistic")} AS is_autistic, {_attribute_value(_BOOLEAN_AS_INT, "PDDparent")} AS pdd_parent
    FROM statements WHERE NOT is_iri GROUP BY 1)
SELECT patient, test, coalesce(given, list_resize([]::INT[], 10)) AS answers, age, gender, ethnicity, jundice,
       is_autistic, if(list_count(given) = 10, list_sum(given), NULL)::INT AS screening_score, pdd_parent
FROM sittings LEFT JOIN replies USING (test) LEFT JOIN attributes USING (patient)"""


def _to_boolean_literal(expr: str) -> str:
    return f"""CASE WHEN {parse_number(expr)} = 1 OR lower({trim_whitespace(expr)}) = 'yes' THEN 'true'
                    WHEN {parse_number(expr)} = 0 OR lower({trim_whitespace(expr)}) = 'no' THEN 'false' END"""


_REPLY_LINKS = ", ".join(
    f"('test', 'has_question', '{SCREENING}quest{q}_' || {_to_boolean_literal(f'a{q}_score')}, NULL)"
    for q in range(1, 11)
)

KG_POPULATE = f"""
WITH respondents AS (SELECT *, {parse_number("age")} AS years FROM screenings WHERE NOT {IS_HEADER}),
facts AS (
    SELECT class, class || id AS name, property, obj, kind FROM respondents, LATERAL (VALUES
        ('paziente', 'IdPaziente', id::TEXT, 'string'), ('test', 'IdTest', id::TEXT, 'string'),
        ('paziente', 'did_test', '{SCREENING}test' || id, NULL), ('paziente', 'Etnia', ethnicity, 'string'),
        ('paziente', 'Age', if(years >= 0 AND years = floor(years), printf('%.0f', abs(years)), NULL),
         'nonNegativeInteger'),
        ('paziente', 'Gender', nullif(regexp_extract(upper({trim_whitespace("gender")}), '^[FM]$'), ''), 'string'),
        ('paziente', 'Ittero', {_to_boolean_literal("jundice")}, 'boolean'),
        ('paziente', 'isAutistic', {_to_boolean_literal("is_autistic")}, 'boolean'),
        ('paziente', 'PDDparent', {_to_boolean_literal("pdd_parent")}, 'boolean'),
        {_REPLY_LINKS}) AS stated(class, property, obj, kind)
    WHERE obj IS NOT NULL
    UNION ALL
    SELECT 'domanda', 'quest' || q || '_' || reply, unnest(['NumQuestion', 'Risposta']), unnest([q::TEXT, reply]),
           unnest(['nonNegativeInteger', 'boolean'])
    FROM range(1, 11) AS questions(q), (VALUES ('true'), ('false')) AS replies(reply))
SELECT '{SCREENING}' || name AS subj, '{SCREENING}' || property AS pred, obj, kind IS NULL AS is_iri,
       '{XSD}' || kind AS datatype
FROM facts
UNION
SELECT '{SCREENING}' || name, '{RDF}type', unnest(['{SCREENING}' || class, '{OWL}NamedIndividual']), true, NULL
FROM facts"""
