"""Independent DuckDB SQL for the jobs, over views named after the tables.

Each constant states, in SQL over ``incident_calls``, ``export_files``,
``parish_catalog`` and ``province_list``, what one job returns.  They are
written from the job definitions, not from the Spark code, and the tests
compare each job with its statement.  Shared steps are common table
expressions prepended to every statement.
"""

from __future__ import annotations

_NULL_TOKENS = "('', 'NA', 'N/A', 'NULL', 'null', 'nan', 'NaN', 'None')"
# Unicode white space (as Python's str.isspace) for RE2, which has no \p{White_Space}.
_WS = r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
_DAY_FIRST = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?$"
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?)?$"


def _norm(x: str) -> str:
    collapsed = f"trim(regexp_replace({x}, '{_WS}', ' ', 'g'))"
    lowered = f"lower({collapsed})"
    spelled = f"replace(replace(replace({lowered}, 'ß', 'ss'), 'æ', 'ae'), 'œ', 'oe')"
    return f"strip_accents({spelled})"


def _tok(x: str) -> str:
    return f"CASE WHEN {x} IN {_NULL_TOKENS} THEN NULL ELSE {x} END"


def _clean_code(x: str) -> str:
    t = f"trim(regexp_replace({x}, '\\.0$', ''))"
    return f"CASE WHEN regexp_matches({t}, '^[0-9]{{1,6}}$') THEN lpad({t}, 6, '0') ELSE {t} END"


def _pad(x: str, width: int = 6) -> str:
    return f"CASE WHEN length({x}) < {width} THEN lpad({x}, {width}, '0') ELSE {x} END"


def _parse_date(x: str) -> str:
    t = f"trim({x})"
    return (
        f"CASE WHEN regexp_matches({t}, '{_DAY_FIRST}') THEN "
        f"try_strptime({t}, ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y']) "
        f"WHEN regexp_matches({t}, '{_ISO}') THEN "
        f"try_strptime({t}, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']) END"
    )


def _round2(x: str) -> str:
    return f"coalesce(round_even(({x}) * 100, 0) / 100, 0.0)"


def _pct(part: str, total: str) -> str:
    return _round2(f"CASE WHEN {total} = 0 THEN NULL ELSE CAST({part} AS DOUBLE) / {total} * 100 END")


_SENTINELS = "('0', 'zona no delimitada')"

# The calls' texts as they landed, beside those read with "no value" tokens as NULL.
_LANDED = ", ".join(
    f"{c} AS landed_{c}" for c in ("fecha", "provincia", "canton", "cod_parroquia", "parroquia", "servicio", "subtipo")
)

BASE_CTES = f"""
raw AS (
  SELECT source_file,
    {_tok('fecha')} AS fecha, {_tok('provincia')} AS provincia, {_tok('canton')} AS canton,
    {_tok('cod_parroquia')} AS cod_parroquia, {_tok('parroquia')} AS parroquia,
    {_tok('servicio')} AS servicio, {_tok('subtipo')} AS subtipo, {_tok('extra')} AS extra,
    {_LANDED}
  FROM incident_calls
),
chosen AS (
  SELECT file_path, CAST(split_part(file_path, '/', 1) AS INTEGER) AS catalog_year,
         substr(file_path, strpos(file_path, '/') + 1) AS archivo, header, byte_size
  FROM export_files
  WHERE regexp_matches(split_part(file_path, '/', 1), '^[0-9]{{4}}$')
    AND regexp_matches(substr(file_path, strpos(file_path, '/') + 1), '^(emergencias|incidentes)_[^/]*\\.csv$')
    AND NOT ends_with(substr(file_path, strpos(file_path, '/') + 1), '_georreferenciado.csv')
),
editions AS (SELECT DISTINCT edition_year FROM parish_catalog),
status AS (
  SELECT c.file_path, c.catalog_year, c.archivo,
    list_filter(['Fecha', 'provincia', 'Canton', 'Cod_Parroquia', 'Parroquia'],
      lambda r: NOT list_contains(coalesce(list_transform(c.header, lambda h: trim(regexp_replace(h, '^\\x{{feff}}', ''))), []), r)) AS missing,
    e.edition_year IS NOT NULL AS has_edition
  FROM chosen c LEFT JOIN editions e ON e.edition_year = c.catalog_year
),
accepted AS (SELECT file_path, catalog_year, archivo FROM status WHERE has_edition AND len(missing) = 0),
normalized AS (
  SELECT r.*,
    {_norm('r.provincia')} AS n_prov, {_norm('r.canton')} AS n_canton, {_norm('r.parroquia')} AS n_parr,
    {_norm('r.servicio')} AS n_serv, {_norm('r.subtipo')} AS n_sub, {_clean_code('r.cod_parroquia')} AS n_code
  FROM raw r
),
cleaned AS (
  SELECT * FROM normalized WHERE n_prov IS NOT NULL AND n_prov NOT IN {_SENTINELS}
),
cat_keys AS (
  SELECT DISTINCT edition_year, {_pad('trim(dpa_parroq)')} AS code
  FROM parish_catalog WHERE length(trim(dpa_parroq)) > 0
),
geocoded AS (
  SELECT {_parse_date('c.fecha')} AS Fecha, c.n_prov AS provincia, c.n_canton AS Canton,
    c.n_code AS Cod_Parroquia, c.n_parr AS Parroquia, c.n_serv AS Servicio, c.n_sub AS Subtipo,
    c.n_prov AS prov_norm, c.n_canton AS canton_norm, c.n_parr AS parr_norm, k.code AS DPA_PARROQ,
    a.catalog_year, regexp_extract(c.source_file, '[^/]*$') AS archivo_origen
  FROM cleaned c
  JOIN accepted a ON a.file_path = c.source_file
  LEFT JOIN cat_keys k ON k.edition_year = a.catalog_year AND k.code = c.n_code
),
fact AS (
  SELECT Fecha, provincia, Canton, Cod_Parroquia, Parroquia, Servicio, Subtipo, DPA_PARROQ
  FROM geocoded WHERE DPA_PARROQ IS NOT NULL
)
"""


def _q(select: str) -> str:
    return f"WITH {BASE_CTES.strip()}\n{select.strip()}\n"


MONTHLY_PROVINCE_COUNTS_SQL = _q("""
SELECT strftime(Fecha, '%Y-%m') AS Ano_Mes, provincia, CAST(count(*) AS BIGINT) AS Cantidad
FROM fact WHERE Fecha IS NOT NULL GROUP BY 1, 2
""")

YEAR_MONTH_COUNTS_SQL = _q("""
SELECT CAST(year(Fecha) AS INTEGER) AS Ano, CAST(month(Fecha) AS INTEGER) AS Mes, CAST(count(*) AS BIGINT) AS Cantidad
FROM fact WHERE Fecha IS NOT NULL GROUP BY 1, 2
""")

WEEKDAY_COUNTS_SQL = _q("""
SELECT CAST(isodow(Fecha) - 1 AS INTEGER) AS DiaSemana, CAST(count(*) AS BIGINT) AS Cantidad
FROM fact WHERE Fecha IS NOT NULL GROUP BY 1
""")

PROVINCE_COUNTS_SQL = _q("""
SELECT provincia AS Provincia, CAST(count(*) AS BIGINT) AS Cantidad FROM fact GROUP BY 1
""")

CANTON_COUNTS_SQL = _q("""
SELECT Canton, provincia, CAST(count(*) AS BIGINT) AS Cantidad FROM fact WHERE Canton IS NOT NULL GROUP BY 1, 2
""")

YEAR_SERVICE_COUNTS_SQL = _q("""
SELECT CAST(year(Fecha) AS INTEGER) AS Ano, Servicio, CAST(count(*) AS BIGINT) AS Cantidad
FROM fact WHERE Fecha IS NOT NULL AND Servicio IS NOT NULL GROUP BY 1, 2
""")

PARISH_RANKING_SQL = _q("""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, Parroquia, provincia) AS INTEGER) AS posicion,
  Parroquia, provincia, CAST(count(*) AS BIGINT) AS Cantidad
FROM fact WHERE Parroquia IS NOT NULL GROUP BY Parroquia, provincia
""")

TOP_PARISHES_SQL = _q("""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, Parroquia, provincia) AS INTEGER) AS posicion,
    Parroquia, provincia, CAST(count(*) AS BIGINT) AS Cantidad, Parroquia || ' (' || provincia || ')' AS Etiqueta
  FROM fact WHERE Parroquia IS NOT NULL GROUP BY Parroquia, provincia
) WHERE posicion <= 15
""")

CLEAN_INCIDENTS_SQL = _q("""
SELECT source_file, fecha, n_prov AS provincia, n_canton AS canton, n_code AS cod_parroquia, n_parr AS parroquia,
  n_serv AS servicio, n_sub AS subtipo, n_prov AS prov_norm, n_canton AS canton_norm, n_parr AS parr_norm
FROM cleaned
""")

GEOCODED_ROWS_SQL = _q("SELECT * FROM geocoded")

FACT_SQL = _q("SELECT * FROM fact")

CALENDAR_FACT_SQL = _q("""
SELECT *, CAST(year(Fecha) AS INTEGER) AS Ano, CAST(month(Fecha) AS INTEGER) AS Mes, CAST(hour(Fecha) AS INTEGER) AS Hora,
  CAST(isodow(Fecha) - 1 AS INTEGER) AS DiaSemana, strftime(Fecha, '%Y-%m') AS Ano_Mes
FROM fact
""")

MATCH_COVERAGE_SQL = _q(f"""
SELECT CAST(count(*) AS BIGINT) AS total_registros, CAST(count(DPA_PARROQ) AS BIGINT) AS georreferenciados,
  CAST(count(*) - count(DPA_PARROQ) AS BIGINT) AS sin_georreferenciar,
  {_pct('count(DPA_PARROQ)', 'count(*)')} AS porcentaje_exito,
  {_pct('count(*) - count(DPA_PARROQ)', 'count(*)')} AS porcentaje_fallo
FROM geocoded
""")

_PER_FILE = """
per_file AS (
  SELECT CAST(a.catalog_year AS VARCHAR) AS ano, a.archivo,
    CAST(count(g.archivo_origen) AS BIGINT) AS total_registros, CAST(count(g.DPA_PARROQ) AS BIGINT) AS georreferenciados
  FROM accepted a LEFT JOIN geocoded g ON g.catalog_year = a.catalog_year AND g.archivo_origen = a.archivo
  GROUP BY 1, 2
)
"""

COVERAGE_BY_FILE_SQL = _q(f"""
, {_PER_FILE.strip()}
SELECT ano, archivo, total_registros, georreferenciados, total_registros - georreferenciados AS sin_georreferenciar,
  {_pct('georreferenciados', 'total_registros')} AS porcentaje_exito
FROM per_file
""").replace("\n, per_file", ", per_file")

COVERAGE_ROLLUP_SQL = _q(f"""
, {_PER_FILE.strip()}
SELECT coalesce(ano, 'TOTAL') AS ano, CAST(sum(total_registros) AS BIGINT) AS total_registros,
  CAST(sum(georreferenciados) AS BIGINT) AS georreferenciados,
  CAST(sum(total_registros - georreferenciados) AS BIGINT) AS sin_georreferenciar,
  {_pct('sum(georreferenciados)', 'sum(total_registros)')} AS porcentaje_exito
FROM per_file GROUP BY ROLLUP (ano)
""").replace("\n, per_file", ", per_file")

CONSOLIDATION_SUMMARY_SQL = _q(f"""
SELECT coalesce(CAST(catalog_year AS VARCHAR), 'TOTAL') AS ano, CAST(count(DISTINCT archivo_origen) AS BIGINT) AS archivos,
  CAST(count(*) AS BIGINT) AS total_registros, CAST(count(DPA_PARROQ) AS BIGINT) AS georreferenciados,
  CAST(count(*) - count(DPA_PARROQ) AS BIGINT) AS sin_georreferenciar,
  {_pct('count(DPA_PARROQ)', 'count(*)')} AS porcentaje_exito
FROM geocoded GROUP BY ROLLUP (catalog_year)
""")

ROWS_PER_SOURCE_SQL = _q("""
SELECT catalog_year, archivo_origen, CAST(count(*) AS BIGINT) AS cantidad FROM geocoded GROUP BY 1, 2
""")

DATE_RANGE_SQL = _q("""
SELECT catalog_year, min(Fecha) AS fecha_min, max(Fecha) AS fecha_max FROM geocoded GROUP BY 1
""")

SELECTED_FILES_SQL = _q("SELECT file_path, catalog_year, archivo FROM chosen")

FILE_STATUS_SQL = _q("""
SELECT file_path, catalog_year,
  CASE WHEN has_edition AND len(missing) = 0 THEN 'accepted' ELSE 'rejected' END AS status,
  CASE WHEN NOT has_edition THEN 'no catalogue edition'
       WHEN len(missing) > 0 THEN 'missing columns: ' || array_to_string(missing, ', ') END AS reason
FROM status
""")

FILE_MANIFEST_SQL = _q("""
SELECT file_path, byte_size, round_even(byte_size / 1048576.0 * 100, 0) / 100 AS size_mb,
  CAST(sum(byte_size) OVER () AS BIGINT) AS total_bytes
FROM chosen
""")

TAG_SOURCE_SQL = """
SELECT *, regexp_extract(source_file, '[^/]*$') AS archivo_origen FROM incident_calls
"""

SCAN_RAW_SQL = _q("""
SELECT fecha AS Fecha, provincia, canton AS Canton, cod_parroquia AS Cod_Parroquia, parroquia AS Parroquia,
  servicio AS Servicio, subtipo AS Subtipo, extra, source_file
FROM raw
""")

_RAW_COLS = (
    ("Fecha", "fecha"), ("provincia", "provincia"), ("Canton", "canton"), ("Cod_Parroquia", "cod_parroquia"),
    ("Parroquia", "parroquia"), ("Servicio", "servicio"), ("Subtipo", "subtipo"), ("extra", "extra"),
)

NULL_PROFILE_SQL = _q(
    " UNION ALL ".join(
        f"SELECT '{name}' AS columna, CAST(count(*) - count({col}) AS BIGINT) AS nulos FROM raw" for name, col in _RAW_COLS
    )
)

DISTINCT_COUNTS_SQL = _q(
    " UNION ALL ".join(
        f"SELECT '{name}' AS columna, CAST(count(DISTINCT {col}) AS BIGINT) AS distintos FROM raw" for name, col in _RAW_COLS
    )
)

PROVINCE_VALUE_COUNTS_SQL = _q("""
SELECT provincia AS valor, CAST(count(*) AS BIGINT) AS veces FROM raw GROUP BY 1
""")

PROVINCE_FILTER_COUNTS_SQL = _q("""
SELECT CAST((SELECT count(*) FROM incident_calls) AS BIGINT) AS antes, CAST((SELECT count(*) FROM cleaned) AS BIGINT) AS despues,
  CAST((SELECT count(*) FROM incident_calls) - (SELECT count(*) FROM cleaned) AS BIGINT) AS eliminadas
""")

INVALID_PROVINCE_BREAKDOWN_SQL = _q("""
SELECT CAST(count(*) AS BIGINT) AS total_filas,
  CAST(count(*) FILTER (WHERE provincia = '0') AS BIGINT) AS cero,
  CAST(count(*) FILTER (WHERE upper(provincia) = 'ZONA NO DELIMITADA') AS BIGINT) AS zona_no_delimitada,
  CAST(count(*) FILTER (WHERE provincia IS NULL) AS BIGINT) AS nulo,
  CAST(count(*) FILTER (WHERE provincia = '0' OR upper(provincia) = 'ZONA NO DELIMITADA' OR provincia IS NULL) AS BIGINT) AS total_a_eliminar
FROM raw
""")

INVALID_PROVINCE_ROWS_SQL = _q("""
SELECT source_file, provincia, canton AS Canton, parroquia AS Parroquia, cod_parroquia AS Cod_Parroquia FROM raw
WHERE provincia = '0' OR upper(provincia) = 'ZONA NO DELIMITADA' OR provincia IS NULL
""")

PIVOT_YEAR_MONTH_SQL = _q("""
SELECT CAST(year(Fecha) AS INTEGER) AS Ano,
""" + ",\n".join(
    f"  CAST(count(*) FILTER (WHERE month(Fecha) = {m}) AS BIGINT) AS {name}"
    for m, name in enumerate(("Ene", "Feb", "Mar", "Abr", "May", "Jun", "Jul", "Ago", "Sep", "Oct", "Nov", "Dic"), start=1)
) + """
FROM fact WHERE Fecha IS NOT NULL GROUP BY 1
""")

PEAK_WEEKDAY_SQL = _q("""
SELECT DiaSemana, ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'][DiaSemana + 1] AS Dia, Cantidad
FROM (SELECT CAST(isodow(Fecha) - 1 AS INTEGER) AS DiaSemana, CAST(count(*) AS BIGINT) AS Cantidad
      FROM fact WHERE Fecha IS NOT NULL GROUP BY 1)
ORDER BY Cantidad DESC, DiaSemana LIMIT 1
""")

_MONTH_LIST = "['Ene', 'Feb', 'Mar', 'Abr', 'May', 'Jun', 'Jul', 'Ago', 'Sep', 'Oct', 'Nov', 'Dic']"

PEAK_AND_TROUGH_SQL = _q(f"""
, ym AS (SELECT CAST(year(Fecha) AS INTEGER) AS Ano, CAST(month(Fecha) AS INTEGER) AS Mes, CAST(count(*) AS BIGINT) AS Cantidad
         FROM fact WHERE Fecha IS NOT NULL GROUP BY 1, 2)
SELECT tipo, Ano, Mes, {_MONTH_LIST}[Mes] || ' ' || CAST(Ano AS VARCHAR) AS etiqueta, Cantidad FROM (
  (SELECT 'pico' AS tipo, * FROM ym ORDER BY Cantidad DESC, Ano, Mes LIMIT 1)
  UNION ALL
  (SELECT 'minimo' AS tipo, * FROM ym ORDER BY Cantidad, Ano, Mes LIMIT 1)
)
""").replace("\n, ym", ", ym")

MEAN_MONTHLY_SQL = _q("""
SELECT CAST(count(*) AS BIGINT) AS meses, avg(Cantidad) AS promedio_mensual FROM (
  SELECT count(*) AS Cantidad FROM fact WHERE Fecha IS NOT NULL GROUP BY year(Fecha), month(Fecha))
""")

TOP_PROVINCE_SERIES_SQL = _q("""
, top AS (SELECT provincia FROM fact GROUP BY 1 ORDER BY count(*) DESC, provincia LIMIT 5)
SELECT strftime(Fecha, '%Y-%m') AS Ano_Mes, provincia, CAST(count(*) AS BIGINT) AS Cantidad
FROM fact WHERE Fecha IS NOT NULL AND provincia IN (SELECT provincia FROM top) GROUP BY 1, 2
""").replace("\n, top", ", top")

UNMATCHED_PLACES_SQL = _q("""
SELECT CAST(row_number() OVER (ORDER BY prov_norm NULLS LAST, canton_norm NULLS LAST, parr_norm NULLS LAST) AS INTEGER) AS posicion,
  prov_norm, canton_norm, parr_norm
FROM (SELECT DISTINCT prov_norm, canton_norm, parr_norm FROM geocoded WHERE DPA_PARROQ IS NULL)
QUALIFY posicion <= 300
""")

FLAG_DUPLICATES_SQL = _q("""
SELECT source_file, fecha, n_prov AS provincia, n_canton AS canton, n_code AS cod_parroquia, n_parr AS parroquia,
  n_serv AS servicio, n_sub AS subtipo, n_prov AS prov_norm, n_canton AS canton_norm, n_parr AS parr_norm,
  CAST(count(*) OVER (PARTITION BY fecha, n_canton, n_parr, n_code, n_serv, n_sub) AS BIGINT) AS veces
FROM cleaned
QUALIFY veces > 1
""")

REJECTED_ROWS_SQL = _q(f"""
, matched AS (
  SELECT n.*, k.code AS dpa FROM normalized n
  JOIN accepted a ON a.file_path = n.source_file
  LEFT JOIN cat_keys k ON k.edition_year = a.catalog_year AND k.code = n.n_code
)
SELECT source_file, landed_fecha AS fecha, landed_provincia AS provincia, landed_canton AS canton,
  landed_cod_parroquia AS cod_parroquia, landed_parroquia AS parroquia, landed_servicio AS servicio, landed_subtipo AS subtipo,
  CASE WHEN n_prov IS NULL OR n_prov IN {_SENTINELS} THEN 'sin provincia' ELSE 'sin codigo' END AS motivo
FROM matched WHERE n_prov IS NULL OR n_prov IN {_SENTINELS} OR dpa IS NULL
""").replace("\n, matched", ", matched")

NORMALIZE_PLACE_TEXT_SQL = _q(f"""
SELECT columna, valor,
  CASE WHEN columna = 'provincia' AND norm IN {_SENTINELS} THEN NULL ELSE norm END AS normalizado
FROM (
  SELECT DISTINCT columna, valor, {_norm('valor')} AS norm FROM (
    SELECT 'provincia' AS columna, provincia AS valor FROM raw
    UNION ALL SELECT 'Canton', canton FROM raw
    UNION ALL SELECT 'Parroquia', parroquia FROM raw)
  WHERE valor IS NOT NULL)
""")

CLEAN_PARISH_CODES_SQL = _q(f"""
SELECT valor, limpio, {_pad('limpio')} AS clave FROM (
  SELECT DISTINCT cod_parroquia AS valor, {_clean_code('cod_parroquia')} AS limpio FROM raw WHERE cod_parroquia IS NOT NULL)
""")

PARSE_CALL_DATES_SQL = _q(f"""
SELECT valor, CAST({_parse_date('valor')} AS TIMESTAMP) AS fecha
FROM (SELECT DISTINCT fecha AS valor FROM raw WHERE fecha IS NOT NULL)
""")

PREPARE_CATALOG_SQL = _q(f"""
, ranked AS (
  SELECT CAST(edition_year AS INTEGER) AS edition_year, {_pad('trim(dpa_parroq)')} AS code,
    {_pad('trim(dpa_provin)', 2)} AS DPA_PROVIN, trim(dpa_despro) AS DPA_DESPRO,
    {_pad('trim(dpa_canton)', 4)} AS DPA_CANTON, trim(dpa_descan) AS DPA_DESCAN, trim(dpa_despar) AS DPA_DESPAR,
    row_number() OVER (PARTITION BY edition_year, {_pad('trim(dpa_parroq)')}
                       ORDER BY dpa_despar NULLS LAST, dpa_provin, dpa_despro, dpa_canton, dpa_descan) AS rn
  FROM parish_catalog WHERE length(trim(dpa_parroq)) > 0
)
SELECT edition_year, DPA_PROVIN, DPA_DESPRO, DPA_CANTON, DPA_DESCAN, code AS DPA_PARROQ, DPA_DESPAR,
  {_norm('DPA_DESPRO')} AS prov_norm, {_norm('DPA_DESCAN')} AS canton_norm, {_norm('DPA_DESPAR')} AS parr_norm
FROM ranked WHERE rn = 1
""").replace("\n, ranked", ", ranked")

CATALOG_EDITIONS_SQL = """
SELECT CAST(edition_year AS INTEGER) AS catalog_year, dpa_provin AS DPA_PROVIN, dpa_despro AS DPA_DESPRO,
  dpa_canton AS DPA_CANTON, dpa_descan AS DPA_DESCAN, dpa_parroq AS DPA_PARROQ, dpa_despar AS DPA_DESPAR
FROM parish_catalog
WHERE coalesce(dpa_provin, dpa_despro, dpa_canton, dpa_descan, dpa_parroq, dpa_despar) IS NOT NULL
"""

_CAT_COLS = ("dpa_provin", "dpa_despro", "dpa_canton", "dpa_descan", "dpa_parroq", "dpa_despar", "dpa_zona")

CATALOG_COLUMNS_WITHOUT_NULLS_SQL = " UNION ALL ".join(
    f"SELECT CAST(edition_year AS INTEGER) AS edition_year, '{c}' AS columna, {i} AS posicion FROM parish_catalog "
    f"GROUP BY edition_year HAVING count(*) = count({c})"
    for i, c in enumerate(_CAT_COLS, start=1)
)

CODES_NOT_IN_CATALOG_SQL = _q(f"""
SELECT DISTINCT {_pad('trim(n_code)')} AS codigo FROM cleaned WHERE n_code IS NOT NULL
EXCEPT
SELECT {_pad('trim(dpa_parroq)')} FROM parish_catalog WHERE edition_year = (SELECT min(edition_year) FROM parish_catalog)
""")

_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _lenient_int(x: str) -> str:
    return (
        f"CASE WHEN regexp_matches(trim({x}), '{_DECIMAL}') "
        f"THEN TRY_CAST(trunc(TRY_CAST(trim({x}) AS DECIMAL(38, 9))) AS BIGINT) END"
    )


ORPHAN_CODES_SQL = _q(f"""
, calls AS (SELECT {_lenient_int('n_code')} AS codigo FROM cleaned),
listed AS (SELECT DISTINCT {_lenient_int('dpa_parroq')} AS codigo FROM parish_catalog
           WHERE edition_year = (SELECT min(edition_year) FROM parish_catalog))
SELECT codigo, CAST(count(*) AS BIGINT) AS veces FROM calls
WHERE codigo IS NOT NULL AND codigo NOT IN (SELECT codigo FROM listed WHERE codigo IS NOT NULL)
GROUP BY 1
""").replace("\n, calls", ", calls")

PROVINCE_DOMAIN_SQL = _q(f"""
SELECT n_prov AS provincia, CAST(count(*) AS BIGINT) AS veces FROM cleaned
WHERE n_prov NOT IN (SELECT {_norm('prov_name')} FROM province_list)
GROUP BY 1
""")

CODES_ALL_END_WITH_SQL = _q("""
SELECT r.source_file AS file_path, CAST(count(r.cod_parroquia) AS BIGINT) AS codigos,
  coalesce(bool_and(ends_with(r.cod_parroquia, '.0')) FILTER (WHERE r.cod_parroquia IS NOT NULL), true) AS todos_terminan
FROM raw r JOIN chosen c ON c.file_path = r.source_file GROUP BY 1
""")

DATE_PARSE_FAILURES_SQL = _q(f"""
SELECT file_path, filas, fecha_nula, fecha_invalida, {_pct('fecha_invalida', 'filas')} AS porcentaje_invalida FROM (
  SELECT r.source_file AS file_path, CAST(count(*) AS BIGINT) AS filas,
    CAST(count(*) FILTER (WHERE r.fecha IS NULL) AS BIGINT) AS fecha_nula,
    CAST(count(*) FILTER (WHERE r.fecha IS NOT NULL AND ({_parse_date('r.fecha')}) IS NULL) AS BIGINT) AS fecha_invalida
  FROM raw r JOIN accepted a ON a.file_path = r.source_file GROUP BY 1)
""")

LEGACY_CODE_TO_INT_SQL = f"""
SELECT valor, regexp_replace(valor, '\\.0$', '') AS sin_sufijo,
  CASE WHEN NOT contains(valor, 'nan') AND regexp_matches(valor, '^[0-9]+$') THEN TRY_CAST(valor AS BIGINT) END AS estricto,
  {_lenient_int('valor')} AS flexible
FROM (SELECT DISTINCT trim(cod_parroquia) AS valor FROM incident_calls WHERE cod_parroquia IS NOT NULL)
"""

SHAPE_PROFILE_SQL = _q(
    " UNION ALL ".join(
        f"SELECT {i} AS posicion, '{c}' AS columna, '{t}' AS tipo, CAST(count({c}) AS BIGINT) AS no_nulos, "
        f"CAST(count(*) AS BIGINT) AS filas, 8 AS columnas FROM fact"
        for i, (c, t) in enumerate(
            (
                ("Fecha", "timestamp_ntz"), ("provincia", "string"), ("Canton", "string"), ("Cod_Parroquia", "string"),
                ("Parroquia", "string"), ("Servicio", "string"), ("Subtipo", "string"), ("DPA_PARROQ", "string"),
            ),
            start=1,
        )
    )
)


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB statement."""
    return {
        "monthly_province_counts_from_raw": MONTHLY_PROVINCE_COUNTS_SQL,
        "count_by_month_province": MONTHLY_PROVINCE_COUNTS_SQL,
        "scan_typed_csv": MONTHLY_PROVINCE_COUNTS_SQL,
        "count_by_year_month": YEAR_MONTH_COUNTS_SQL,
        "count_by_weekday": WEEKDAY_COUNTS_SQL,
        "count_by_province": PROVINCE_COUNTS_SQL,
        "count_by_canton": CANTON_COUNTS_SQL,
        "count_by_year_service": YEAR_SERVICE_COUNTS_SQL,
        "rank_parishes": PARISH_RANKING_SQL,
        "top_parishes": TOP_PARISHES_SQL,
        "clean_incidents": CLEAN_INCIDENTS_SQL,
        "geocode_all_years": GEOCODED_ROWS_SQL,
        "finalize_fact": FACT_SQL,
        "calendar_enriched_fact": CALENDAR_FACT_SQL,
        "match_coverage": MATCH_COVERAGE_SQL,
        "coverage_by_file": COVERAGE_BY_FILE_SQL,
        "coverage_rollup": COVERAGE_ROLLUP_SQL,
        "consolidation_summary": CONSOLIDATION_SUMMARY_SQL,
        "count_by_source_file": ROWS_PER_SOURCE_SQL,
        "date_range": DATE_RANGE_SQL,
        "select_input_files": SELECTED_FILES_SQL,
        "isolate_bad_inputs": FILE_STATUS_SQL,
        "file_manifest": FILE_MANIFEST_SQL,
        "tag_source_file": TAG_SOURCE_SQL,
        "scan_raw_csv": SCAN_RAW_SQL,
        "null_profile": NULL_PROFILE_SQL,
        "distinct_counts": DISTINCT_COUNTS_SQL,
        "value_counts_with_nulls": PROVINCE_VALUE_COUNTS_SQL,
        "province_filter_counts": PROVINCE_FILTER_COUNTS_SQL,
        "invalid_province_breakdown": INVALID_PROVINCE_BREAKDOWN_SQL,
        "invalid_province_rows": INVALID_PROVINCE_ROWS_SQL,
        "pivot_year_month": PIVOT_YEAR_MONTH_SQL,
        "peak_weekday": PEAK_WEEKDAY_SQL,
        "peak_and_trough_month": PEAK_AND_TROUGH_SQL,
        "mean_monthly_count": MEAN_MONTHLY_SQL,
        "top_province_series": TOP_PROVINCE_SERIES_SQL,
        "unmatched_places": UNMATCHED_PLACES_SQL,
        "flag_duplicates": FLAG_DUPLICATES_SQL,
        "rejected_rows": REJECTED_ROWS_SQL,
        "normalize_place_text": NORMALIZE_PLACE_TEXT_SQL,
        "clean_parish_codes": CLEAN_PARISH_CODES_SQL,
        "parse_call_dates": PARSE_CALL_DATES_SQL,
        "prepare_catalog": PREPARE_CATALOG_SQL,
        "catalog_columns_without_nulls": CATALOG_COLUMNS_WITHOUT_NULLS_SQL,
        "codes_not_in_catalog": CODES_NOT_IN_CATALOG_SQL,
        "orphan_codes": ORPHAN_CODES_SQL,
        "province_domain_check": PROVINCE_DOMAIN_SQL,
        "codes_all_end_with": CODES_ALL_END_WITH_SQL,
        "date_parse_failures": DATE_PARSE_FAILURES_SQL,
        "legacy_code_to_int": LEGACY_CODE_TO_INT_SQL,
        "shape_profile": SHAPE_PROFILE_SQL,
    }
