"""Strict parsing of JSON text with a declared schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardcast.functions.sql import derive, text

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', 'corrupt')"
)


def parse_bodies(rows: DataFrame, schema: str, keep: Sequence[str]) -> DataFrame:
    """``keep`` and ``parsed``, which is null unless ``body`` is one complete object of the schema.

    ``from_json`` alone ignores whatever follows the first value. So the body is parsed inside an
    envelope, whose closing key is reached only if nothing is left over. Both of its keys are made
    from the body's own digest, so no body can forge them.
    """
    sealed = (
        """'{"sealed": {"' || seal || '": [' || body || '], "/' || seal || '": []}}'"""
    )
    envelope_schema = f"sealed map<string, array<{schema}>>, corrupt string"
    envelope = f"from_json({sealed}, {text(envelope_schema)}, {_STRICT_JSON_OPTIONS})"
    # Behind a generator, the parse is not repeated in every filter and column that uses it.
    opened = derive(rows, seal="md5(body)").selectExpr(
        *keep, "seal", f"inline(array({envelope}))"
    )
    values = "get(map_values(sealed), 0)"
    keys = "array(seal, '/' || seal)"
    intact = f"corrupt is null and map_keys(sealed) = {keys} and size({values}) = 1"
    return opened.selectExpr(*keep, f"if({intact}, get({values}, 0), null) as parsed")
