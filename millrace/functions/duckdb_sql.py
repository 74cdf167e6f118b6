"""DuckDB SQL equivalents of the column functions, used in the reference queries for tests."""


def _json_extract_typed(document: str, path: str, json_types: str, as_type: str) -> str:
    json_args = f"try_cast({document} AS JSON), '${'.' + path if path else ''}'"
    return f"CASE WHEN json_type({json_args}) IN ({json_types}) THEN try_cast(json_extract_string({json_args}) AS {as_type}) END"


def json_string(document: str, path: str = "") -> str:
    return _json_extract_typed(document, path, "'VARCHAR'", "VARCHAR")


def json_boolean(document: str, path: str) -> str:
    return _json_extract_typed(document, path, "'BOOLEAN'", "BOOLEAN")


def json_integer(document: str, path: str) -> str:
    return _json_extract_typed(document, path, "'BIGINT', 'UBIGINT'", "BIGINT")


def json_number(document: str, path: str, as_type: str = "DOUBLE") -> str:
    return _json_extract_typed(document, path, "'BIGINT', 'UBIGINT', 'DOUBLE'", as_type)


def json_kind(document: str, path: str = "") -> str:
    return f"coalesce(json_type(try_cast({document} AS JSON), '${'.' + path if path else ''}'), 'ABSENT')"


def json_array(document: str, path: str) -> str:
    return f"CASE WHEN {json_kind(document, path)} = 'ARRAY' THEN json_extract({document}, '$.{path}[*]') END"


def parse_iso_timestamp(text: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN timezone('UTC', try_cast({text} AS TIMESTAMPTZ)) END"


def parse_decimal(text: str, as_type: str = "DECIMAL(18, 6)") -> str:
    return rf"CASE WHEN regexp_full_match({text}, ' *\d{{1,12}}(\.\d{{1,6}})? *') THEN trim({text})::{as_type} END"


def preview(text: str) -> str:
    return f"CASE WHEN length({text}) > 240 THEN left({text}, 237) || '...' ELSE coalesce({text}, '') END"


def words(text: str) -> str:
    return rf"regexp_extract_all(lower({text}), '\p{{L}}+')"
