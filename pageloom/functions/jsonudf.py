"""Arrow-batched Spark column functions over JSON text, built on ``jsontext``.

Each function takes a string column and returns a column; Spark ships batches
of values to Python workers over Arrow, so no per-row serialisation happens and
the surrounding plan (filters, joins, aggregates) stays in the JVM.  Workers hold
the Python values of a few texts at a time, and results as Arrow arrays.
"""

from __future__ import annotations

import functools
import io
import json
import os
import re
import threading
import zipfile
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pageloom.functions import jsontext as jt
from pageloom.session import limit_batches

_shipped: set[str] = set()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make ``pageloom`` importable on Python workers of this application.

    Deployments normally install the package on every node; shipping a zip of
    it through ``addPyFile`` keeps ad-hoc sessions working too.  Done once per
    application.  Batches sent to the workers are limited in every session.
    """
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    limit_batches(spark)
    app = spark.sparkContext.applicationId
    with _ship_lock:
        if app in _shipped:
            return
        root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _, files in os.walk(os.path.join(root, "pageloom")):
                for name in files:
                    if name.endswith(".py") or name.endswith(".sql"):
                        full = os.path.join(folder, name)
                        zf.write(full, os.path.relpath(full, root))
        import tempfile
        handle, path = tempfile.mkstemp(prefix="pageloom-", suffix=".zip")
        with os.fdopen(handle, "wb") as out:
            out.write(buf.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped.add(app)


_S = T.StringType()
TEXTS_TYPE = T.ArrayType(_S)
LEAF_TYPE = T.ArrayType(T.StructType([
    T.StructField("path", _S), T.StructField("value", _S), T.StructField("kind", _S),
    T.StructField("candidates", T.IntegerType())]))
COLLAPSED_TYPE = T.ArrayType(T.StructType([
    T.StructField("path", _S), T.StructField("value", _S), T.StructField("kind", _S)]))
WIDTH_TYPE = T.ArrayType(T.StructType([
    T.StructField("array_path", _S), T.StructField("len", T.IntegerType())]))


# Texts after whose results these are moved from Python to Arrow.
_PORTION = 200


def _arrow_type(kind: T.DataType) -> pa.DataType:
    if isinstance(kind, T.ArrayType):
        return pa.list_(_arrow_type(kind.elementType))
    if isinstance(kind, T.MapType):
        return pa.map_(_arrow_type(kind.keyType), _arrow_type(kind.valueType))
    if isinstance(kind, T.StructType):
        return pa.struct([(field.name, _arrow_type(field.dataType)) for field in kind])
    return {"string": pa.string(), "int": pa.int32(), "boolean": pa.bool_()}[kind.simpleString()]


def each_text(kind: T.DataType, function: Callable):
    """A function of text columns that gives ``function`` of each row's texts; structs are tuples.

    It is declared nondeterministic, as Spark otherwise copies it into every filter and field
    taken from its result, and each copy parses all texts again in Python workers of its own.
    """
    result = _arrow_type(kind)

    @F.arrow_udf(kind)
    def of_texts(*texts: pa.Array) -> pa.Array:
        portions = [pa.array(list(map(function, *(column.slice(start, _PORTION).to_pylist() for column in texts))), result)
                    for start in range(0, len(texts[0]), _PORTION)]
        return pa.concat_arrays(portions) if portions else pa.array([], result)

    return of_texts.asNondeterministic()


def _transactions(body):
    if body is None:
        return None
    ok, spans = jt.member_spans(body, "transactions")
    return spans if ok else None


_page_transactions = each_text(TEXTS_TYPE, _transactions)


def page_transactions(body: Column) -> Column:
    """Elements of a page body's ``transactions`` array, exactly as written; null when absent."""
    ship_package()
    return _page_transactions(body)


ARRAY_TYPE = T.StructType([T.StructField("records", T.IntegerType()), T.StructField("line", _S)])


def _page_array(body):
    items = _transactions(body)
    return None if items is None else (len(items), jt.compact(f"[{','.join(items)}]"))


_write_page_array = each_text(ARRAY_TYPE, _page_array)


def page_array(body: Column) -> Column:
    """A page body's ``transactions`` array on one line and its length; null when absent."""
    ship_package()
    return _write_page_array(body)


def _leaves_indexed(record):
    ok, value = jt.try_loads(record)
    if not ok:
        return None
    return [(name, *leaf) for name, leaf in jt.leaves_indexed(value).items()]


_flatten_indexed = each_text(LEAF_TYPE, _leaves_indexed)


def leaves_indexed(record: Column) -> Column:
    """Indexed-flattening leaves of a record: one struct per distinct name, the winner's value."""
    ship_package()
    return _flatten_indexed(record)


# Different leaves that a worker counts before it passes them on.
_HELD = 50_000


def leaf_counter(detail: int, of_pages: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For ``mapInArrow``: counts equal leaves of the texts in the last column, by the columns before it.

    A leaf is told apart by the first ``detail`` of its path, kind and value.  The texts are records,
    or page bodies that hold them.  A record without leaves counts as one leaf of nulls.
    """
    names = ("path", "kind", "value")[:detail]
    none = [(None,) * detail]
    text_of, kind = itemgetter(0), itemgetter(1)

    def table(counts: dict, keys: list[pa.Field]) -> pa.RecordBatch:
        rows = [(*key, *leaf, n) for key, leaves in counts.items() for leaf, n in leaves.items()]
        kinds = [field.type for field in keys] + [pa.string()] * detail + [pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                                          names=[field.name for field in keys] + [*names, "copies"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict = {}
        keys: list[pa.Field] = []
        for batch in batches:
            keys = list(batch.schema)[:-1]
            for start in range(0, batch.num_rows, _PORTION):
                for *key, text in zip(*(column.slice(start, _PORTION).to_pylist() for column in batch.columns)):
                    seen = counts.setdefault(tuple(key), Counter())
                    for record in (_transactions(text) or ()) if of_pages else (text,):
                        ok, value = jt.try_loads(record)
                        leaves = jt.leaves_indexed(value) if ok else {}
                        found = leaves.values()
                        seen.update(zip(*(leaves, map(kind, found), map(text_of, found))[:detail]) if leaves else none)
                if sum(map(len, counts.values())) > _HELD:
                    yield table(counts, keys)
                    counts = {}
        if any(counts.values()):
            yield table(counts, keys)

    return count


@functools.lru_cache(maxsize=16)
def _places(names: str) -> dict[str, int]:
    return {name: place for place, name in enumerate(json.loads(names))}


_QUOTED = re.compile('[,"\r\n]')


def csv_field(text: str) -> str:
    """One CSV field: quoted, with doubled quotes, when it holds a comma, quote, CR or LF."""
    return '"' + text.replace('"', '""') + '"' if _QUOTED.search(text) else text


def _csv_line(record, names):
    places = _places(names)
    fields = [""] * len(places)
    ok, value = jt.try_loads(record)
    for path, (text, _, _) in jt.leaves_indexed(value).items() if ok else ():
        if text:
            fields[places[path]] = csv_field(text)
    return ",".join(fields) or '""'


_write_csv_line = each_text(_S, _csv_line)


def csv_line(record: Column, names: Column) -> Column:
    """A record's leaves as a CSV line under ``names``, a JSON array of all its report's paths.

    A line that would be blank is ``""``, so that CSV readers still see it.
    """
    ship_package()
    return _write_csv_line(record, names)


def leaf_values(record: Column, paths: Sequence[str]) -> Column:
    """The values of a record's leaves at ``paths``, in that order; null where it has none."""
    ship_package()
    places = {path: place for place, path in enumerate(paths)}

    def aligned(text):
        values = [None] * len(places)
        ok, value = jt.try_loads(text)
        for path, (leaf, _, _) in jt.leaves_indexed(value).items() if ok else ():
            if path in places:
                values[places[path]] = leaf
        return values

    return each_text(TEXTS_TYPE, aligned)(record)


def _leaves_collapsed(record):
    ok, value = jt.try_loads(record)
    if not ok:
        return None
    return [(name, *leaf) for name, leaf in jt.leaves_collapsed(value).items()]


_flatten_collapsed = each_text(COLLAPSED_TYPE, _leaves_collapsed)


def leaves_collapsed(record: Column) -> Column:
    """Collapsed-flattening leaves of a record (no positions in names)."""
    ship_package()
    return _flatten_collapsed(record)


ROW_TYPE = T.ArrayType(T.StructType([T.StructField(n, _S) for n in ("table_path", "position", "fields")]))


def _table_rows(record):
    ok, value = jt.try_loads(record)
    return jt.table_rows(value) if ok else None


_split_tables = each_text(ROW_TYPE, _table_rows)


def table_rows(record: Column) -> Column:
    """A record's rows in one table per array, each with its position and its scalars as JSON."""
    ship_package()
    return _split_tables(record)


def _widths(record):
    ok, value = jt.try_loads(record)
    if not ok:
        return None
    return jt.array_widths(value)


_array_widths = each_text(WIDTH_TYPE, _widths)


def array_widths(record: Column) -> Column:
    """Every array inside a record with its flattened name and length."""
    ship_package()
    return _array_widths(record)


def _body_records(body):
    ok, value = jt.try_loads(body)
    if not ok:
        return None
    if isinstance(value, list) and not isinstance(value, jt.Members):
        return [jt.dumps(item) for item in value]
    return [jt.dumps(value)]


_link_body_records = each_text(TEXTS_TYPE, _body_records)


def body_records(body: Column) -> Column:
    """Records of a list API page: elements of a top-level array, else the whole body."""
    ship_package()
    return _link_body_records(body)


def _items(body):
    ok, value = jt.try_loads(body)
    if not ok:
        return None
    if isinstance(value, jt.Members):
        found = jt.member(value, "data")
        value = found[0] if found else None
    if not isinstance(value, list) or isinstance(value, jt.Members):
        return None
    return [jt.dumps(item) for item in value if isinstance(item, jt.Members)]


_list_items = each_text(TEXTS_TYPE, _items)


def list_items(body: Column) -> Column:
    """Object items of a list page: a top-level array or the ``data`` array of an object."""
    ship_package()
    return _list_items(body)


def _is_json(text):
    return jt.try_loads(text)[0]


_valid_json = each_text(T.BooleanType(), _is_json)


def is_json(text: Column) -> Column:
    """True when the text is valid JSON (NaN allowed, as the record decoder allows it)."""
    ship_package()
    return _valid_json(text)


def _fields_function(paths: tuple[tuple[str, ...], ...]):
    def extract(text):
        ok, found = jt.pick_paths(text, paths)
        return tuple(part for path in paths for part in (ok and found.get(path) or (None, None)))
    return extract


def json_fields(text: Column, **paths: str) -> Column:
    """Pick values at dotted key paths of a JSON object, with their JSON kinds.

    ``json_fields(col, id="id", customer_id="customer.id")`` returns a struct with
    ``id``/``id_kind`` and ``customer_id``/``customer_id_kind`` string fields: the
    scalar text (strings unquoted, numbers as written) or the source text of a
    container, and its kind (object, array, string, number, boolean, null).
    Missing paths give nulls.  A repeated key resolves to its last occurrence.
    """
    ship_package()
    names = list(paths)
    split = tuple(tuple(p.split(".")) for p in paths.values())
    extract = _fields_function(split)
    schema = T.StructType([T.StructField(field, _S) for n in names for field in (n, n + "_kind")])
    return each_text(schema, extract)(text)


MEMBER_TYPE = T.MapType(_S, T.StructType([T.StructField("text", _S), T.StructField("kind", _S)]))


def _members(text):
    found = jt.top_members(text)
    if found is None:
        return None
    return list(found.items())


_top_members = each_text(MEMBER_TYPE, _members)


def top_members(text: Column) -> Column:
    """Top-level members of a JSON object as a map key -> (text, kind); null for non-objects.

    A repeated key keeps its last value, as a decoder building a dictionary would.
    """
    ship_package()
    return _top_members(text)


def _scalar_at(value, path: tuple[str, ...]) -> tuple:
    found = jt.get_path(value, path)
    if found is None:
        return None, None
    kind = jt.kind_of(found[0])
    return None if kind in ("object", "array") else jt.scalar_text(found[0]), kind


def element_fields(text: Column, path: str, own: dict[str, str], **paths: str) -> Column:
    """Scalars of the object elements of the array at a key path of a JSON object.

    Each element gives a struct of its position ``pos``, the object's ``own`` scalars and the
    element's, at dotted key paths: ``sku="sku"`` gives ``sku`` and its JSON kind ``sku_kind``.
    The object is parsed once for all of them.
    """
    ship_package()
    array = tuple(path.split("."))
    outer, inner = ([tuple(p.split(".")) for p in found.values()] for found in (own, paths))

    def pick(text):
        ok, value = jt.try_loads(text)
        found = jt.get_path(value, array) if ok else None
        if found is None or type(found[0]) is not list:
            return None
        head = [part for p in outer for part in _scalar_at(value, p)]
        return [(i, *head, *(part for p in inner for part in _scalar_at(node, p)))
                for i, node in enumerate(found[0]) if isinstance(node, jt.Members)]

    fields = [T.StructField(field, _S) for n in (*own, *paths) for field in (n, n + "_kind")]
    return each_text(T.ArrayType(T.StructType([T.StructField("pos", T.IntegerType()), *fields])), pick)(text)


_compact_json = each_text(_S, jt.compact)


def compact_json(text: Column) -> Column:
    """Valid JSON text re-printed on one line (order, duplicates and numbers kept); else null."""
    ship_package()
    return _compact_json(text)
