"""Reference SQL (DuckDB dialect) stating what the jobs return, for testing.

Each constant is a complete query over the raw export tables registered as views under
their own names (``procesos``, ``ofertas``, ...). They are written independently of the
Spark code, straight from the business rules, and the test suite compares every job
with its statement. :func:`statement` fills in the run date.
"""

from __future__ import annotations

import datetime as dt

# ---------------------------------------------------------------- parsing macros

_PLAIN = r"'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'"


def _t(x):
    return f"trim({x}, ' ')"


def _name(x):
    return f"upper(trim({x}, ' '))"


def _money(x):
    return f"(CASE WHEN regexp_full_match({_t(x)}, {_PLAIN}) THEN TRY_CAST({_t(x)} AS DECIMAL(30,3)) END)"


def _iso(x):
    s = f"substr({_t(x)}, 1, 10)"
    return f"(CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(try_strptime({s}, '%Y-%m-%d') AS DATE) END)"


def _slash_date(x, fmt):
    return (f"(CASE WHEN regexp_full_match({_t(x)}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN TRY_CAST(try_strptime({_t(x)}, '{fmt}') AS DATE) END)")


def _mdy(x):
    return f"coalesce({_iso(x)}, {_slash_date(x, '%m/%d/%Y')})"


def _dmy(x):
    return f"coalesce({_iso(x)}, {_slash_date(x, '%d/%m/%Y')})"


PRELUDE = f"""
P AS (
  SELECT {_t('id_del_proceso')} AS id_proceso, {_t('id_del_portafolio')} AS id_portafolio,
         {_t('nit_entidad')} AS id_nit_entidad, {_t('nit_del_proveedor_adjudicado')} AS id_nit_proveedor,
         {_name('nombre_del_proveedor')} AS nombre_proveedor, {_t('nombre_del_procedimiento')} AS nombre_contrato,
         {_mdy('fecha_de_publicacion_del')} AS fecha_publicacion,
         {_money('precio_base')} AS monto_precio_base, {_money('valor_total_adjudicacion')} AS monto_total_adjudicado
  FROM procesos),
PD AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id_proceso ORDER BY id_proceso ASC NULLS LAST,
      monto_precio_base DESC NULLS LAST, id_portafolio ASC NULLS LAST, id_nit_entidad ASC NULLS LAST,
      id_nit_proveedor ASC NULLS LAST, nombre_proveedor ASC NULLS LAST, fecha_publicacion ASC NULLS LAST,
      monto_total_adjudicado ASC NULLS LAST, nombre_contrato ASC NULLS LAST) AS rn FROM P) WHERE rn = 1),
PF AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id_portafolio ORDER BY id_proceso ASC NULLS LAST,
      monto_precio_base DESC NULLS LAST, id_portafolio ASC NULLS LAST, id_nit_entidad ASC NULLS LAST,
      id_nit_proveedor ASC NULLS LAST, nombre_proveedor ASC NULLS LAST, fecha_publicacion ASC NULLS LAST,
      monto_total_adjudicado ASC NULLS LAST, nombre_contrato ASC NULLS LAST) AS rn FROM P) WHERE rn = 1),
AW AS (SELECT * FROM PD WHERE id_nit_proveedor IS NOT NULL AND id_nit_proveedor NOT IN ('No Definido', 'No Adjudicado')),
O AS (
  SELECT {_t('id_del_proceso_de_compra')} AS id_proceso_compra, {_t('identificador_de_la_oferta')} AS id_oferta,
         {_t('nit_del_proveedor')} AS id_nit_proveedor, {_name('nombre_proveedor')} AS nombre_proveedor,
         {_dmy('fecha_de_registro')} AS fecha_registro_oferta, {_money('valor_de_la_oferta')} AS monto_oferta,
         {_t('nit_entidad_compradora')} AS id_nit_entidad
  FROM ofertas),
D AS (SELECT {_t('identificadorcontrato')} AS id_contrato, {_t('cantidadporrecibir')} AS cant_recibir,
             {_t('cantidadrecibida')} AS cant_recibida FROM entregas),
K AS (SELECT {_t('numero_identificacion')} AS id_empresa, {_t('nit')} AS id_nit_empresa,
             {_t('estado_matricula')} AS tipo_estado_matricula FROM camara_comercio),
KC AS (SELECT id_empresa AS k FROM K WHERE tipo_estado_matricula = 'CANCELADA' AND id_empresa IS NOT NULL
       UNION SELECT id_nit_empresa FROM K WHERE tipo_estado_matricula = 'CANCELADA' AND id_nit_empresa IS NOT NULL),
PEP AS (SELECT {_t('numero_documento')} AS id_nit_pep FROM pep_registro),
SP AS (SELECT {_t('identificacion_funcionario')} AS id_nit_identificacion FROM puestos_sensibles),
CC AS (SELECT DISTINCT {_t('identificaci_n_representante')} AS k FROM contratos_cancelados
       WHERE {_t('identificaci_n_representante')} IS NOT NULL AND {_t('identificaci_n_representante')} <> 'No Definido'),
FN AS (SELECT DISTINCT {_name('nombre_proveedor_objeto_de_la_multa')} AS k FROM multas
       WHERE nombre_proveedor_objeto_de_la_multa IS NOT NULL),
OB AS (SELECT DISTINCT {_t('nombre_2006')} AS k FROM obras_inconclusas WHERE nombre_2006 IS NOT NULL),
RF AS (SELECT DISTINCT responsable_fiscal AS k FROM responsables_fiscales WHERE r IS NULL AND responsable_fiscal IS NOT NULL)
"""


def _with(body: str) -> str:
    return "WITH " + PRELUDE.strip() + ",\n" + body.strip()


def _summary(group: str, label: str, measures: str, total: str = "(SELECT count(*) FROM P)") -> str:
    return f"""
M AS ({measures})
SELECT '{group}' AS nombre_grupo_indicador, '{label}' AS nombre_indicador,
       CAST(coalesce(i, 0) AS BIGINT) AS cantidad_irregularidades,
       CAST(coalesce(c, 0) AS BIGINT) AS cantidad_contratos_irregularidades,
       CAST(m AS DECIMAL(30,3)) AS monto_total_irregularidades,
       CAST(coalesce({total}, 0) AS BIGINT) AS cantidad_contratos_totales,
       DATE '{{as_of}}' AS fecha_ejecucion
FROM M"""


REPEAT_GROUPS_BODY = """
G AS (SELECT id_nit_entidad, id_nit_proveedor, CAST(year(fecha_publicacion) AS INTEGER) AS anio,
             count(*) AS cantidad_asignadas, CAST(sum(monto_precio_base) AS DECIMAL(30,3)) AS monto_precio_base_total
      FROM AW GROUP BY ALL)"""

REPEAT_AWARDS_SUMMARY = _with(REPEAT_GROUPS_BODY + ",\n" + _summary(
    "otros indicadores", "abuso de la contratación",
    "SELECT count(*) FILTER (WHERE cantidad_asignadas >= 3) AS i, "
    "sum(cantidad_asignadas) FILTER (WHERE cantidad_asignadas >= 3) AS c, "
    "sum(monto_precio_base_total) FILTER (WHERE cantidad_asignadas >= 3) AS m, count(*) AS t FROM G",
    total="t"))

REPEAT_AWARD_GROUPS = _with(REPEAT_GROUPS_BODY + """
SELECT * FROM G WHERE cantidad_asignadas >= 3
ORDER BY cantidad_asignadas DESC, id_nit_entidad, id_nit_proveedor, anio""")

# First pair per portfolio over the full product of processes and bids.
COSTLY_PAIRS_BODY = """
PR AS (SELECT PD.id_proceso, PD.id_nit_proveedor, PD.nombre_proveedor, PD.monto_precio_base,
              PD.monto_total_adjudicado, O.id_proceso_compra, O.id_oferta, O.id_nit_proveedor AS oferta_id_nit_proveedor,
              O.nombre_proveedor AS oferta_nombre_proveedor, O.monto_oferta, O.fecha_registro_oferta
       FROM PD JOIN O ON PD.id_portafolio = O.id_proceso_compra),
FP AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id_proceso_compra
         ORDER BY monto_oferta ASC NULLS LAST, fecha_registro_oferta ASC NULLS LAST, id_oferta ASC NULLS LAST,
                  id_proceso ASC NULLS LAST) AS rn FROM PR) WHERE rn = 1),
FL AS (SELECT *, (monto_total_adjudicado > monto_oferta
                  AND coalesce(id_nit_proveedor <> oferta_id_nit_proveedor, true)
                  AND coalesce(nombre_proveedor <> oferta_nombre_proveedor, true)) IS TRUE AS hit FROM FP)"""

COSTLY_OFFERS_SUMMARY = _with(COSTLY_PAIRS_BODY + ",\n" + _summary(
    "otros indicadores", "ofertas Costosas",
    "SELECT count(*) FILTER (WHERE hit) AS i, count(*) FILTER (WHERE hit) AS c, "
    "sum(monto_precio_base) FILTER (WHERE hit) AS m FROM FL",
    total="(SELECT count(*) FROM PR)"))

COSTLY_OFFER_EVIDENCE = _with(COSTLY_PAIRS_BODY + """
SELECT id_proceso_compra, id_proceso, id_nit_proveedor, nombre_proveedor, monto_precio_base, monto_total_adjudicado,
       id_oferta, oferta_id_nit_proveedor, oferta_nombre_proveedor, monto_oferta,
       CAST(monto_total_adjudicado - monto_oferta AS DECIMAL(30,3)) AS monto_diferencia_valor
FROM FL WHERE hit""")

INACTIVE_ROWS_BODY = """
IR AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id_nit_proveedor ORDER BY
         id_proceso ASC NULLS LAST, monto_precio_base DESC NULLS LAST, id_portafolio ASC NULLS LAST,
         id_nit_entidad ASC NULLS LAST, id_nit_proveedor ASC NULLS LAST, nombre_proveedor ASC NULLS LAST,
         fecha_publicacion ASC NULLS LAST, monto_total_adjudicado ASC NULLS LAST, nombre_contrato ASC NULLS LAST) AS rn
       FROM P WHERE id_nit_proveedor IN (SELECT k FROM KC)) WHERE rn = 1)"""

INACTIVE_SUPPLIERS_SUMMARY = _with(INACTIVE_ROWS_BODY + ",\n" + _summary(
    "otros indicadores", "contratos con proveedores inactivos",
    "SELECT count(*) AS i, count(id_proceso) AS c, sum(monto_precio_base) AS m FROM IR"))

PEP_PAIRS_BODY = "PP AS (SELECT PD.* FROM PD JOIN PEP ON PD.id_nit_proveedor = PEP.id_nit_pep)"
PEP_SUPPLIERS_SUMMARY = _with(PEP_PAIRS_BODY + ",\n" + _summary(
    "otros indicadores", "contratos con proveedores PEP",
    "SELECT count(*) AS i, count(*) AS c, sum(monto_precio_base) AS m FROM PP"))

SENSITIVE_PAIRS_BODY = "SPP AS (SELECT P.* FROM P JOIN SP ON P.id_nit_proveedor = SP.id_nit_identificacion)"
SENSITIVE_POSTS_SUMMARY = _with(SENSITIVE_PAIRS_BODY + ",\n" + _summary(
    "otros indicadores", "contratos con proveedores con puestos sensibles",
    "SELECT count(*) AS i, count(*) AS c, sum(monto_precio_base) AS m FROM SPP"))

NAME_ROWS_BODY = """
CR AS (SELECT * FROM PF WHERE id_nit_proveedor IN (SELECT k FROM CC)),
FR AS (SELECT * FROM PF WHERE nombre_proveedor IN (SELECT k FROM FN)),
UR AS (SELECT * FROM PF WHERE nombre_proveedor IN (SELECT k FROM OB)),
RR AS (SELECT * FROM P WHERE nombre_proveedor IN (SELECT k FROM RF))"""


def _distinct(rows, who):
    return f"SELECT count(DISTINCT {who}) AS i, count(DISTINCT id_portafolio) AS c, sum(monto_precio_base) AS m FROM {rows}"


CANCELLED_CONTRACTORS_SUMMARY = _with(NAME_ROWS_BODY + ",\n" + _summary(
    "indicadores incumplimiento", "contratistas con contratos cancelados", _distinct("CR", "id_nit_proveedor")))
FINED_SUPPLIERS_SUMMARY = _with(NAME_ROWS_BODY + ",\n" + _summary(
    "indicadores por inhabilidad", "inhabilitados por multa", _distinct("FR", "nombre_proveedor")))
UNFINISHED_WORKS_SUMMARY = _with(NAME_ROWS_BODY + ",\n" + _summary(
    "indicadores por inhabilidad", "inhabilitados por obras inconclusas", _distinct("UR", "nombre_proveedor")))
FISCAL_LIABILITY_SUMMARY = _with(NAME_ROWS_BODY + ",\n" + _summary(
    "indicadores por inhabilidad", "inhabilitados por responsabilidad fiscal", _distinct("RR", "nombre_proveedor")))

SHORT_BODY = f"""
SL AS (SELECT id_contrato, substr(id_contrato, 12, 8) AS serial, count(*) AS cantidad_lineas_incumplidas FROM D
       WHERE cant_recibida IS NOT NULL AND cant_recibida <> 'No Definido' AND cant_recibir <> 'No Definido'
         AND {_money('cant_recibida')} < {_money('cant_recibir')}
       GROUP BY id_contrato),
QT AS (SELECT DISTINCT id_proceso, id_nit_proveedor, monto_precio_base, nombre_contrato FROM P
       WHERE id_nit_proveedor IS NOT NULL AND id_nit_proveedor NOT IN ('No Definido', 'No Adjudicado')),
SJ AS (SELECT SL.id_contrato, SL.serial, SL.cantidad_lineas_incumplidas, QT.id_proceso, QT.id_nit_proveedor,
              QT.monto_precio_base, QT.nombre_contrato
       FROM SL JOIN QT ON SL.serial = substr(QT.id_proceso, 9, 8))"""

SHORT_DELIVERIES_SUMMARY = _with(SHORT_BODY + ",\n" + _summary(
    "indicadores incumplimiento", "contratos con incumplimiento de entregas",
    "SELECT sum(cantidad_lineas_incumplidas) AS i, count(DISTINCT serial) AS c, "
    "sum(DISTINCT monto_precio_base) AS m FROM SJ"))

SHORT_DELIVERY_CONTRACTS = _with(SHORT_BODY + "\nSELECT * FROM SJ")

DELIVERY_SHORTFALL_BY_SUPPLIER = _with(SHORT_BODY + """
SELECT id_nit_proveedor, count(DISTINCT serial) AS contratos, CAST(sum(cantidad_lineas_incumplidas) AS BIGINT) AS lineas,
       CAST(sum(DISTINCT monto_precio_base) AS DECIMAL(38,3)) AS monto_precio_base_total
FROM SJ GROUP BY id_nit_proveedor""")

DEDUP_PROCESSES = _with("""
X AS (SELECT 1)
SELECT id_proceso, id_portafolio, id_nit_entidad, id_nit_proveedor, nombre_proveedor, nombre_contrato,
       fecha_publicacion, monto_precio_base, monto_total_adjudicado FROM PD""")

WATCHLIST_MATCHES = _with(INACTIVE_ROWS_BODY + ",\n" + PEP_PAIRS_BODY + ",\n" + SENSITIVE_PAIRS_BODY + ",\n"
                          + NAME_ROWS_BODY.strip() + """
SELECT 'contratos con proveedores inactivos' AS nombre_indicador, id_proceso, id_portafolio, id_nit_proveedor, nombre_proveedor, monto_precio_base FROM IR
UNION ALL SELECT 'contratos con proveedores PEP', id_proceso, id_portafolio, id_nit_proveedor, nombre_proveedor, monto_precio_base FROM PP
UNION ALL SELECT 'contratos con proveedores con puestos sensibles', id_proceso, id_portafolio, id_nit_proveedor, nombre_proveedor, monto_precio_base FROM SPP
UNION ALL SELECT 'contratistas con contratos cancelados', id_proceso, id_portafolio, id_nit_proveedor, nombre_proveedor, monto_precio_base FROM CR
UNION ALL SELECT 'inhabilitados por multa', id_proceso, id_portafolio, id_nit_proveedor, nombre_proveedor, monto_precio_base FROM FR
UNION ALL SELECT 'inhabilitados por obras inconclusas', id_proceso, id_portafolio, id_nit_proveedor, nombre_proveedor, monto_precio_base FROM UR
UNION ALL SELECT 'inhabilitados por responsabilidad fiscal', id_proceso, id_portafolio, id_nit_proveedor, nombre_proveedor, monto_precio_base FROM RR""")

_SUMMARIES = [REPEAT_AWARDS_SUMMARY, COSTLY_OFFERS_SUMMARY, INACTIVE_SUPPLIERS_SUMMARY, PEP_SUPPLIERS_SUMMARY,
              SENSITIVE_POSTS_SUMMARY, CANCELLED_CONTRACTORS_SUMMARY, SHORT_DELIVERIES_SUMMARY,
              FINED_SUPPLIERS_SUMMARY, UNFINISHED_WORKS_SUMMARY, FISCAL_LIABILITY_SUMMARY]
INDICATOR_REPORT = "\nUNION ALL\n".join(f"SELECT * FROM ({s})" for s in _SUMMARIES)

# ---------------------------------------------------------------- alerts

EVENTS_BODY = """
EV AS (SELECT *, CASE WHEN regexp_full_match(event_time, '[0-9]{6}')
                      THEN try_strptime(strftime(event_date, '%Y-%m-%d') || ' ' || event_time, '%Y-%m-%d %H%M%S') END AS hora
       FROM eventos_contrato),
E AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id_no_contrato ORDER BY hora ASC,
        monto_contrato DESC NULLS LAST, event_date ASC NULLS LAST, event_time ASC NULLS LAST, id_nit_entidad ASC NULLS LAST,
        id_nit_proveedor ASC NULLS LAST, id_nit_empresa ASC NULLS LAST, id_portafolio ASC NULLS LAST,
        nombre_proveedor ASC NULLS LAST, nombre_responsable_fiscal ASC NULLS LAST) AS rn
      FROM EV WHERE hora IS NOT NULL) WHERE rn = 1),
PAIRS AS (SELECT id_nit_entidad, id_nit_proveedor FROM AW GROUP BY ALL HAVING count(*) >= 2),
FEED AS (
  SELECT id_no_contrato, 'otros indicadores' AS g, 'abuso de la contratación' AS l,
         EXISTS (SELECT 1 FROM PAIRS WHERE PAIRS.id_nit_entidad = E.id_nit_entidad AND PAIRS.id_nit_proveedor = E.id_nit_proveedor) AS hit,
         monto_contrato, hora FROM E
  WHERE id_nit_proveedor IS NOT NULL AND id_nit_proveedor NOT IN ('No Definido', 'No Adjudicado')
  UNION ALL SELECT id_no_contrato, 'otros indicadores', 'contratos con proveedores inactivos', id_nit_empresa IN (SELECT k FROM KC), monto_contrato, hora FROM E
  UNION ALL SELECT id_no_contrato, 'otros indicadores', 'contratos con proveedores PEP', id_nit_proveedor IN (SELECT id_nit_pep FROM PEP), monto_contrato, hora FROM E
  UNION ALL SELECT id_no_contrato, 'otros indicadores', 'contratos con proveedores con puestos sensibles', id_nit_proveedor IN (SELECT id_nit_identificacion FROM SP), monto_contrato, hora FROM E
  UNION ALL SELECT id_no_contrato, 'indicadores incumplimiento', 'contratistas con contratos cancelados', id_nit_proveedor IN (SELECT k FROM CC), monto_contrato, hora FROM E
  UNION ALL SELECT id_no_contrato, 'indicadores por inhabilidad', 'inhabilitados por multa', nombre_proveedor IN (SELECT k FROM FN), monto_contrato, hora FROM E
  UNION ALL SELECT id_no_contrato, 'indicadores por inhabilidad', 'inhabilitados por obras inconclusas', nombre_proveedor IN (SELECT k FROM OB), monto_contrato, hora FROM E
  UNION ALL SELECT id_no_contrato, 'indicadores por inhabilidad', 'inhabilitados por responsabilidad fiscal', nombre_responsable_fiscal IN (SELECT k FROM RF), monto_contrato, hora FROM E),
ALERTS AS (
  SELECT id_no_contrato, g AS nombre_grupo_indicador, l AS nombre_indicador,
         CASE WHEN hit IS TRUE THEN 'Si' ELSE 'No' END AS tipo_alerta_irregularidad,
         monto_contrato,
         struct_pack(start := time_bucket(INTERVAL 5 MINUTE, hora),
                     "end" := time_bucket(INTERVAL 5 MINUTE, hora) + INTERVAL 5 MINUTE) AS "window",
         hora AS fecha_ejecucion
  FROM FEED)"""

ALERT_FEED = _with(EVENTS_BODY + "\nSELECT * FROM ALERTS")


def _one_alert(label: str) -> str:
    return _with(EVENTS_BODY + f"\nSELECT * FROM ALERTS WHERE nombre_indicador = '{label}'")


ALERT_REPEAT_AWARDS = _one_alert("abuso de la contratación")
ALERT_INACTIVE_SUPPLIER = _one_alert("contratos con proveedores inactivos")
ALERT_PEP = _one_alert("contratos con proveedores PEP")
ALERT_SENSITIVE_POST = _one_alert("contratos con proveedores con puestos sensibles")
ALERT_CANCELLED_CONTRACTOR = _one_alert("contratistas con contratos cancelados")
ALERT_FINED = _one_alert("inhabilitados por multa")
ALERT_UNFINISHED_WORKS = _one_alert("inhabilitados por obras inconclusas")
ALERT_FISCAL_LIABILITY = _one_alert("inhabilitados por responsabilidad fiscal")

ALERT_DAILY_SUMMARY = _with(EVENTS_BODY + """
SELECT CAST(fecha_ejecucion AS DATE) AS dia, any_value(nombre_grupo_indicador) AS nombre_grupo_indicador, nombre_indicador,
       count(*) AS eventos, count(*) FILTER (WHERE tipo_alerta_irregularidad = 'Si') AS alertas_si,
       CAST(sum(monto_contrato) FILTER (WHERE tipo_alerta_irregularidad = 'Si') AS DECIMAL(38,3)) AS monto_si
FROM ALERTS GROUP BY 1, 3""")

# ---------------------------------------------------------------- analytics

CHEAPEST_OFFER_PER_PORTFOLIO = _with("""
R AS (SELECT *, row_number() OVER (PARTITION BY id_proceso_compra ORDER BY monto_oferta ASC NULLS LAST,
        fecha_registro_oferta ASC NULLS LAST, id_oferta ASC NULLS LAST, id_nit_proveedor ASC NULLS LAST,
        nombre_proveedor ASC NULLS LAST) AS rn,
        count(*) OVER (PARTITION BY id_proceso_compra) AS cantidad_ofertas FROM O)
SELECT id_proceso_compra, id_oferta, id_nit_proveedor, nombre_proveedor, monto_oferta, fecha_registro_oferta,
       cantidad_ofertas FROM R WHERE rn = 1""")

PORTFOLIO_BID_SUMMARY = _with("""
X AS (SELECT 1)
SELECT id_proceso_compra, count(*) AS ofertas, count(DISTINCT id_nit_proveedor) AS oferentes,
       min(monto_oferta) AS monto_min, max(monto_oferta) AS monto_max FROM O GROUP BY id_proceso_compra""")

TOP_BIDDERS = _with("""
C AS (SELECT id_nit_proveedor, count(*) AS ofertas FROM O WHERE id_nit_proveedor IS NOT NULL GROUP BY 1),
R AS (SELECT *, CAST(rank() OVER (ORDER BY ofertas DESC) AS INTEGER) AS rango FROM C)
SELECT * FROM R WHERE rango <= 20""")

APPROX_DISTINCT_BIDDERS_PER_BUYER = _with("""
X AS (SELECT 1)
SELECT id_nit_entidad, count(DISTINCT id_nit_proveedor) AS oferentes_aprox FROM O
WHERE id_nit_entidad IS NOT NULL AND id_nit_proveedor IS NOT NULL GROUP BY 1""")

BUYER_SUPPLIER_CONCENTRATION = _with("""
C AS (SELECT id_nit_entidad, CAST(year(fecha_publicacion) AS INTEGER) AS anio, id_nit_proveedor, count(*) AS n
      FROM AW GROUP BY ALL),
R AS (SELECT *, row_number() OVER (PARTITION BY id_nit_entidad, anio ORDER BY n DESC, id_nit_proveedor) AS rn,
             sum(n) OVER (PARTITION BY id_nit_entidad, anio) AS procesos,
             count(*) OVER (PARTITION BY id_nit_entidad, anio) AS proveedores FROM C)
SELECT id_nit_entidad, anio, CAST(procesos AS BIGINT) AS procesos, proveedores, id_nit_proveedor AS top_proveedor,
       n AS top_procesos, n / procesos AS participacion FROM R WHERE rn = 1""")

SUPPLIER_RISK_PROFILE = _with("""
X AS (SELECT 1)
SELECT id_nit_proveedor, count(*) AS procesos, CAST(sum(monto_precio_base) AS DECIMAL(38,3)) AS monto_precio_base_total,
  bool_or(id_nit_proveedor IN (SELECT k FROM KC)) AS inactivo,
  bool_or(id_nit_proveedor IN (SELECT id_nit_pep FROM PEP)) AS pep,
  bool_or(id_nit_proveedor IN (SELECT id_nit_identificacion FROM SP)) AS puesto_sensible,
  bool_or(id_nit_proveedor IN (SELECT k FROM CC)) AS rep_cancelado,
  bool_or(coalesce(nombre_proveedor IN (SELECT k FROM FN), false)) AS multado,
  bool_or(coalesce(nombre_proveedor IN (SELECT k FROM OB), false)) AS obra_inconclusa,
  bool_or(coalesce(nombre_proveedor IN (SELECT k FROM RF), false)) AS resp_fiscal,
  CAST(bool_or(id_nit_proveedor IN (SELECT k FROM KC)) AS INTEGER)
  + CAST(bool_or(id_nit_proveedor IN (SELECT id_nit_pep FROM PEP)) AS INTEGER)
  + CAST(bool_or(id_nit_proveedor IN (SELECT id_nit_identificacion FROM SP)) AS INTEGER)
  + CAST(bool_or(id_nit_proveedor IN (SELECT k FROM CC)) AS INTEGER)
  + CAST(bool_or(coalesce(nombre_proveedor IN (SELECT k FROM FN), false)) AS INTEGER)
  + CAST(bool_or(coalesce(nombre_proveedor IN (SELECT k FROM OB), false)) AS INTEGER)
  + CAST(bool_or(coalesce(nombre_proveedor IN (SELECT k FROM RF), false)) AS INTEGER) AS listas
FROM AW GROUP BY id_nit_proveedor""")

AWARD_AMOUNT_COUNTS = _with("""
X AS (SELECT 1)
SELECT CAST(year(fecha_publicacion) AS INTEGER) AS anio, count(*) AS procesos FROM PD
WHERE monto_total_adjudicado > 0 GROUP BY 1""")


def statement(sql: str, as_of: dt.date) -> str:
    """The statement with its run date filled in."""
    return sql.replace("{as_of}", as_of.isoformat())

# ---------------------------------------------------------------- streams and jobs

RAW_EVENTS = """
SELECT event_date, event_time, id_no_contrato, id_nit_entidad, id_nit_proveedor, id_nit_empresa, id_portafolio,
       nombre_proveedor, nombre_responsable_fiscal, monto_contrato FROM eventos_contrato"""

NEWEST_DAY_EVENTS = RAW_EVENTS + "\nWHERE event_date = (SELECT max(event_date) FROM eventos_contrato)"

FIRST_EVENT_PER_CONTRACT = _with(EVENTS_BODY + """
SELECT event_date, event_time, id_no_contrato, id_nit_entidad, id_nit_proveedor, id_nit_empresa, id_portafolio,
       nombre_proveedor, nombre_responsable_fiscal, monto_contrato, hora AS hora_evento FROM E""")

NEWEST_DAY_ALERTS = _with(EVENTS_BODY.replace(
    "FROM eventos_contrato)", "FROM eventos_contrato WHERE event_date = (SELECT max(event_date) FROM eventos_contrato))", 1)
    + "\nSELECT * FROM ALERTS")

WINDOW_TOTALS = _with(EVENTS_BODY + """
SELECT id_no_contrato,
       struct_pack(start := time_bucket(INTERVAL 5 MINUTE, hora),
                   "end" := time_bucket(INTERVAL 5 MINUTE, hora) + INTERVAL 5 MINUTE) AS "window",
       count(*) AS eventos, CAST(sum(monto_contrato) AS DECIMAL(38,3)) AS monto_total, max(hora) AS ultima_hora
FROM EV WHERE hora IS NOT NULL GROUP BY id_no_contrato, time_bucket(INTERVAL 5 MINUTE, hora)""")

# ---------------------------------------------------------------- normalisers

_DIGITS_TIME = "[0-9]{1,2}:[0-9]{2}:[0-9]{2}"


def _shape(x, pattern, value):
    return f"(CASE WHEN regexp_full_match({_t(x)}, '{pattern}') THEN {value} END)"


def _dec(x, p, s):
    return f"(CASE WHEN regexp_full_match({_t(x)}, {_PLAIN}) THEN TRY_CAST({_t(x)} AS DECIMAL({p},{s})) END)"


def _grouped(x):
    return _money(f"replace({x}, ',', '')")


def _int(x):
    return _shape(x, "[+-]?[0-9]+", f"TRY_CAST({_t(x)} AS INTEGER)")


def _code(x):
    return (f"(CASE WHEN regexp_full_match({_t(x)}, {_PLAIN}) THEN "
            f"CAST(TRY_CAST(trunc(TRY_CAST({_t(x)} AS DECIMAL(38,10))) AS INTEGER) AS VARCHAR) END)")


def _iso_only(x):
    return _iso(x)


def _ymd8(x):
    d = _shape(x, "[0-9]{8}", f"TRY_CAST(try_strptime({_t(x)}, '%Y%m%d') AS DATE)")
    return f"(CASE WHEN year({d}) >= 1959 THEN {d} END)"


def _ts(x, pattern, fmt):
    return _shape(x, pattern, f"try_strptime({_t(x)}, '{fmt}')")


def _fraction_ts(x, sep, digits):
    pattern = f"[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}{sep}[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{1,{digits}}})?"
    base = f"try_strptime(substr({_t(x)}, 1, 19), '%Y-%m-%d{sep}%H:%M:%S')"
    micros = (f"coalesce(TRY_CAST(rpad(substr(regexp_extract({_t(x)}, '[.]([0-9]+)$', 1), 1, 6), 6, '0') AS BIGINT), 0)")
    return _shape(x, pattern, f"{base} + to_microseconds({micros})")


def _mdy24(x):
    return _ts(x, f"[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} {_DIGITS_TIME}", "%m/%d/%Y %H:%M:%S")


def _mdy12(x):
    return _ts(x, f"[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} {_DIGITS_TIME} (AM|PM)", "%m/%d/%Y %I:%M:%S %p")


def _dmy24(x):
    return _ts(x, f"[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} {_DIGITS_TIME}", "%d/%m/%Y %H:%M:%S")


def _url(x):
    return f"(CASE WHEN {x} IS NULL THEN NULL ELSE trim('{{' || coalesce({x}.url, 'null') || '}}', ' ') END)"


def _scrub(x):
    return f"regexp_replace({_t(x)}, '[A-Za-z_/.,*\t ' || chr(65533) || '-]', '', 'g')"


# table -> (column expressions, filter) of each normaliser statement
_NORMALIZED: dict = {}


def _select(table: str, cols: list[tuple[str, str]], where: str = "") -> str:
    _NORMALIZED[table] = (dict(cols), where)
    body = ",\n       ".join(f"{expr} AS {name}" for name, expr in cols)
    return f"SELECT {body},\n       DATE '{{as_of}}' AS fecha_corte_datos\nFROM {table}{where}"


NORMALIZED_PROCESSES = _select("procesos", [
    ("nombre_entidad", _t("entidad")), ("id_nit_entidad", _t("nit_entidad")),
    ("nombre_depto_entidad", _t("departamento_entidad")), ("nombre_ciudad_entidad", _t("ciudad_entidad")),
    ("tipo_orden_territorial_entidad", _t("ordenentidad")), ("id_proceso", _t("id_del_proceso")),
    ("id_referencia", _t("referencia_del_proceso")), ("id_portafolio", _t("id_del_portafolio")),
    ("nombre_contrato", _t("nombre_del_procedimiento")), ("desc_contrato", _t("descripci_n_del_procedimiento")),
    ("tipo_fase", _t("fase")), ("fecha_publicacion", _mdy("fecha_de_publicacion_del")),
    ("fecha_actualizacion", _mdy("fecha_de_ultima_publicaci")), ("monto_precio_base", _money("precio_base")),
    ("tipo_contratacion", _t("modalidad_de_contratacion")), ("cantidad_duracion", _t("duracion")),
    ("tipo_duracion", _t("unidad_de_duracion")), ("cantidad_prov_invitados", _t("proveedores_invitados")),
    ("cantidad_resp_proced", _t("respuestas_al_procedimiento")),
    ("tipo_estado_proced", _t("estado_del_procedimiento")), ("tipo_respuesta_adjudicado", _t("adjudicado")),
    ("id_adjudicado", _t("id_adjudicacion")), ("id_proveedor_secop", _t("codigoproveedor")),
    ("fecha_adjudicacion", _mdy("fecha_adjudicacion")),
    ("monto_total_adjudicado", _money("valor_total_adjudicacion")),
    ("nombre_usuario_adjor", _t("nombre_del_adjudicador")), ("nombre_proveedor", _name("nombre_del_proveedor")),
    ("id_nit_proveedor", _t("nit_del_proveedor_adjudicado")),
    ("id_codigo_categoria", _t("codigo_principal_de_categoria")),
    ("tipo_estado_apertura", _t("estado_de_apertura_del_proceso")), ("tipo_contrato", _t("tipo_de_contrato")),
    ("desc_url_proceso", _url("urlproceso")), ("id_entidad", _t("codigo_entidad")),
    ("tipo_estado_resumen", _t("estadoresumen")),
])

NORMALIZED_OFFERS = _select("ofertas", [
    ("fecha_registro_oferta", _dmy("fecha_de_registro")), ("desc_oferta", _t("referencia_de_la_oferta")),
    ("id_oferta", _t("identificador_de_la_oferta")), ("monto_oferta", _money("valor_de_la_oferta")),
    ("nombre_entidad", _t("entidad_compradora")), ("id_nit_entidad", _t("nit_entidad_compradora")),
    ("desc_moneda_monto", _t("moneda")), ("desc_contrato", _t("descripcion_del_procedimiento")),
    ("id_proceso_compra", _t("id_del_proceso_de_compra")), ("tipo_contratacion", _t("modalidad")),
    ("tipo_invitacion_directa", _t("invitacion_directa")), ("nombre_proveedor", _name("nombre_proveedor")),
    ("id_nit_proveedor", _t("nit_del_proveedor")), ("id_entidad", _t("codigo_entidad")),
    ("id_proveedor_secop", _t("codigo_proveedor")),
])

NORMALIZED_CANCELLED_CONTRACTS = _select("contratos_cancelados", [
    ("id_contrato", _t("id_contrato")), ("nombre_entidad", _t("nombre_entidad")),
    ("id_nit_entidad", _t("nit_entidad")), ("nombre_depto_entidad", _t("departamento")),
    ("nombre_ciudad_datos", _t("ciudad")), ("id_proceso_compra", _t("proceso_de_compra")),
    ("id_ref_contrato", _t("referencia_del_contrato")), ("tipo_estado_contrato", _t("estado_contrato")),
    ("tipo_contrato", _t("tipo_de_contrato")), ("tipo_modalidad_contrato", _t("modalidad_de_contratacion")),
    ("fecha_firma", _dmy("fecha_de_firma")), ("fecha_inicio_contrato", _dmy("fecha_de_inicio_del_contrato")),
    ("id_proveedor", _t("documento_proveedor")), ("nombre_proveedor", _name("proveedor_adjudicado")),
    ("monto_contrato", _money("valor_del_contrato")), ("monto_pagado", _money("valor_pagado")),
    ("monto_facturado", _money("valor_facturado")),
    ("nombre_representante_legal", _name("nombre_representante_legal")),
    ("id_nit_rep_legal", _t("identificaci_n_representante")), ("desc_url_proceso", _url("urlproceso")),
    ("fecha_modificacion", f"coalesce({_dmy24('fechamodificacion')}, {_fraction_ts('fechamodificacion', 'T', 9)})"),
])

NORMALIZED_COMPANIES = _select("camara_comercio", [
    ("id_camara", _t("codigo_camara")), ("nombre_camara", _name("camara_comercio")),
    ("id_matricula_mercantil", _t("matricula")), ("nombre_razon_social", _name("razon_social")),
    ("nombre_primer_apellido", _name("primer_apellido")), ("nombre_segundo_apellido", _name("segundo_apellido")),
    ("nombre_primero", _name("primer_nombre")), ("tipo_identificacion", _t("clase_identificacion")),
    ("id_empresa", _t("numero_identificacion")), ("id_nit_empresa", _t("nit")),
    ("id_digito_verificacion", _t("digito_verificacion")), ("id_ciiu_principal", _t("cod_ciiu_act_econ_pri")),
    ("fecha_matricula", _ymd8("fecha_matricula")), ("fecha_ultima_renovacion", _ymd8("fecha_renovacion")),
    ("fecha_anio_renovado", _t("ultimo_ano_renovado")), ("fecha_cancelacion", _ymd8("fecha_cancelacion")),
    ("tipo_organizacion", _t("organizacion_juridica")), ("tipo_estado_matricula", _t("estado_matricula")),
    ("tipo_identificacion_rep_leg", _t("clase_identificacion_rl")),
    ("id_nit_rep_leg", _t("num_identificacion_representante_legal")),
    ("nombre_rep_leg", _name("representante_legal")),
    ("fecha_acutalizacion", _ts("fecha_actualizacion", f"[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}",
                                "%Y/%m/%d %H:%M:%S")),
])

NORMALIZED_PEP = _select("pep_registro", [
    ("id_nit_pep", _t("numero_documento")), ("nombre_pep", _name("nombre_pep")),
    ("nombre_cargo_pep", _t("denominacion_cargo")), ("nombre_entidad", _t("nombre_entidad")),
    ("fecha_vinculacion", f"coalesce({_mdy24('fecha_vinculacion')}, {_mdy12('fecha_vinculacion')})"),
    ("fecha_desvinculacion", f"coalesce({_mdy24('fecha_desvinculacion')}, {_mdy12('fecha_desvinculacion')})"),
    ("desc_url_hoja_vida_pep", _t("enlace_hoja_vida_sigep")),
])

NORMALIZED_SENSITIVE_POSTS = _select("puestos_sensibles", [
    ("tipo_identificacion", _t("tipo_dcto")), ("id_nit_identificacion", _t("identificacion_funcionario")),
    ("nombre_empleado", _name("nombre_completo")), ("desc_sexo_empleado", _t("sexo")),
    ("nombre_nacionalidad_empleado", _t("nacionalidad")), ("nombre_mcpio_empleado", _t("municipio_nacimiento")),
    ("numero_meses_exp_pub", _t("meses_experiencia_publico")),
    ("numero_meses_exp_priv", _t("meses_experiencia_privado")),
    ("tipo_nivel_educativo", _t("nivel_academico")), ("id_entidad", _t("cod_institucion")),
    ("nombre_entidad", _t("nombre_institucion")), ("tipo_orden_territorial_entidad", _t("orden")),
    ("tipo_nivel_jerarquico", _t("nivel_jerarquico_empleo")),
    ("tipo_nombramiento", f"coalesce({_t('tipo_nombramiento')}, 'NO DEFINIDO')"),
    ("nombre_cargo", _t("denominacion_empleo_actual")), ("monto_asignacion_salarial", _grouped("asig_basica")),
    ("fecha_vinculacion", _mdy24("fecha_vinculacion")),
])

NORMALIZED_FINES = _select("multas", [
    ("numero_registro", _t("_c0")), ("id_proceso", _t("id_proceso")), ("id_referencia", _t("referencia_proceso")),
    ("id_contrato", _t("id_contrato")), ("id_entidad", _t("codigo_entidad_creadora")),
    ("nombre_entidad", _name("nombre_entidad_creadora")),
    ("id_contratista", _t("codigo_proveedor_objeto_de_la_multa")),
    ("nombre_contratista_sancionado", _name("nombre_proveedor_objeto_de_la_multa")),
    ("monto_sancion", _money("valor")), ("monto_sancion_pagado", _money("valor_pagado")),
    ("fecha_registro_sanacion", _mdy24("fecha_evento")), ("tipo_aplica_garantia", _t("aplico_garantias")),
    ("codigo_acto", _t("numero_de_acto")), ("tipo_sancion", _t("tipo_de_sancion")), ("tipo_estado", _t("estado")),
])

NORMALIZED_UNFINISHED_WORKS = _select("obras_inconclusas", [
    ("id_entidad", _t("cod_entidad")), ("id_obra", _t("cod_obra")), ("id_consecutivo", _t("consecutivo")),
    ("id_acta", _t("numero_acta_2011")), ("fecha_acta", _iso_only("fecha_2011")),
    ("id_nit_entidad", _scrub("entidad_2010")), ("id_proceso", _t("numero_proceso_2010")),
    ("tipo_obra_inconclusa", _t("tipo_2010")), ("tipo_estado_contrato", _t("estado_2010")),
    ("monto_asegurado", _money("valor_asegurado_2009")), ("nombre_rol", _t("rol_2006")),
    ("id_rol", _t("identificacion_2006")), ("nombre_rol_1", _t("nombre_2006")),
    ("id_departamento", _code("cod_departamento_2004")), ("id_ciudad", _code("cod_ciudad_2004")),
    ("monto_contrato", _money("valor_contrato_2002")), ("numero_dias_plazo", _int("plazo_en_dias_2002")),
    ("desc_obra_inconclusa", _t("descripcion_2007")), ("numero_area_predio", _dec("area_predio_2000", 10, 5)),
    ("por_ultimo_avance", _dec("ultimo_avance_2000", 7, 4)),
    ("numero_latitud_inicial", _dec("latitudinicial_2000", 10, 5)),
    ("numero_longitud_inicial", _dec("longitudinicial_2000", 10, 5)),
    ("fecha_modificacion", _iso_only("fecha_inicio_2002")), ("id_nit_entidad_1", _scrub("nit_2001")),
])

NORMALIZED_FISCAL_LIABILITY = _select("responsables_fiscales", [
    ("nombre_responsable_fiscal", "responsable_fiscal"), ("id_responsable_fiscal", "tipo_y_num_docuemento"),
    ("nombre_entidad_afectada", "entidad_afectada"), ("tipo_respons_responsable_fiscal", "tr"),
    ("cant_registros_responsable_fiscal", _int("r")), ("desc_apertura_sancion_colusion", "ente_que_reporta"),
    ("nombre_depto_entidad", "departamento"), ("nombre_mcpio_entidad", "municipio"),
], where=" WHERE r IS NULL")

_REAL = _fraction_ts("fechadeentregareal", " ", 7)
NORMALIZED_DELIVERIES = _select("entregas", [
    ("id_contrato", _t("identificadorcontrato")), ("nombre_plan", _t("nombreplan")),
    ("tipo_ejecucion", _t("tipoejecucion")), ("porc_avance_esper", _dec("porcentajedeavanceesperado", 7, 4)),
    ("fecha_entrega_real", f"(CASE WHEN year({_REAL}) NOT IN (18, 202, 218, 219, 221) THEN {_REAL} END)"),
    ("fecha_entrega_esperada", _fraction_ts("fechadeentregaesperada", " ", 7)),
    ("cant_recibir", _t("cantidadporrecibir")), ("cant_recibida", _t("cantidadrecibida")),
    ("fecha_creacion", _fraction_ts("fechacreacion", " ", 7)), ("id_nit_entidad", _t("nit_entidad")),
])


NORMALIZED_SUPPLIERS = _select("proveedores", [
    ("nombre_proveedor", _t("nombre")), ("id_proveedor", _t("nit")), ("tipo_empresa", _t("tipo_empresa")),
    ("tipo_marca_pyme", _t("espyme")), ("desc_ubicacion", _t("ubicacion")), ("fecha_creacion", _mdy("fecha_creacion")),
    ("fecha_anio_creacion", f"CAST(year({_mdy('fecha_creacion')}) AS INTEGER)"), ("nombre_pais", _t("pais")),
    ("nombre_depto_proveedor", _t("departamento")), ("nombre_mcpio_proveedor", _t("municipio")),
    ("id_unspsc_proveedor", _t("codigo_categoria_principal")),
    ("desc_unspsc_proveedor", _t("descripcion_categoria_principal")),
    ("tipo_identificacion_rep_legal", _t("tipo_doc_representante_legal")),
    ("id_representante_legal", _t("num_doc_representante_legal")),
    ("nombre_representante_legal", _t("nombre_representante_legal")), ("id_registro_provedor", _t("codigo")),
])

# ---------------------------------------------------------------- audits and stored outputs

# Typed output columns of the ten normalisers and the raw column each is parsed from.
TYPED_SOURCES = {
    "procesos": [("fecha_publicacion", "fecha_de_publicacion_del"), ("fecha_actualizacion", "fecha_de_ultima_publicaci"),
                 ("monto_precio_base", "precio_base"), ("fecha_adjudicacion", "fecha_adjudicacion"),
                 ("monto_total_adjudicado", "valor_total_adjudicacion")],
    "ofertas": [("fecha_registro_oferta", "fecha_de_registro"), ("monto_oferta", "valor_de_la_oferta")],
    "contratos_cancelados": [("fecha_firma", "fecha_de_firma"), ("fecha_inicio_contrato", "fecha_de_inicio_del_contrato"),
                             ("monto_contrato", "valor_del_contrato"), ("monto_pagado", "valor_pagado"),
                             ("monto_facturado", "valor_facturado"), ("fecha_modificacion", "fechamodificacion")],
    "camara_comercio": [("fecha_matricula", "fecha_matricula"), ("fecha_ultima_renovacion", "fecha_renovacion"),
                        ("fecha_cancelacion", "fecha_cancelacion"), ("fecha_acutalizacion", "fecha_actualizacion")],
    "pep_registro": [("fecha_vinculacion", "fecha_vinculacion"), ("fecha_desvinculacion", "fecha_desvinculacion")],
    "puestos_sensibles": [("monto_asignacion_salarial", "asig_basica"), ("fecha_vinculacion", "fecha_vinculacion")],
    "multas": [("monto_sancion", "valor"), ("monto_sancion_pagado", "valor_pagado"),
               ("fecha_registro_sanacion", "fecha_evento")],
    "obras_inconclusas": [("fecha_acta", "fecha_2011"), ("monto_asegurado", "valor_asegurado_2009"),
                          ("monto_contrato", "valor_contrato_2002"), ("numero_dias_plazo", "plazo_en_dias_2002"),
                          ("numero_area_predio", "area_predio_2000"), ("por_ultimo_avance", "ultimo_avance_2000"),
                          ("numero_latitud_inicial", "latitudinicial_2000"),
                          ("numero_longitud_inicial", "longitudinicial_2000"), ("fecha_modificacion", "fecha_inicio_2002")],
    "responsables_fiscales": [("cant_registros_responsable_fiscal", "r")],
    "entregas": [("porc_avance_esper", "porcentajedeavanceesperado"), ("fecha_entrega_real", "fechadeentregareal"),
                 ("fecha_entrega_esperada", "fechadeentregaesperada"), ("fecha_creacion", "fechacreacion")],
}


def _failures(table: str) -> str:
    exprs, where = _NORMALIZED[table]
    parts = []
    for out, raw in TYPED_SOURCES[table]:
        present = f"{raw} IS NOT NULL AND trim(CAST({raw} AS VARCHAR), ' ') <> ''"
        parts.append(f"SELECT '{table}' AS tabla, '{out}' AS columna, count(*) FILTER (WHERE {present}) AS valores, "
                     f"count(*) FILTER (WHERE {present} AND ({exprs[out]}) IS NULL) AS fallidos FROM {table}{where}")
    return "\nUNION ALL\n".join(parts)


PARSE_FAILURES = "\nUNION ALL\n".join(_failures(t) for t in TYPED_SOURCES)

EVENTS_PER_DAY = "SELECT event_date, count(*) AS filas FROM eventos_contrato GROUP BY event_date"

# Ten snapshots stored on 2024-01-07, processes and offers again on 2024-01-14.
NEWEST_SNAPSHOT_ROWCOUNTS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS tabla, DATE '{'2024-01-14' if t in ('procesos', 'ofertas') else '2024-01-07'}' AS fecha_corte_datos, "
    f"count(*) AS filas FROM {t}{' WHERE r IS NULL' if t == 'responsables_fiscales' else ''}"
    for t in TYPED_SOURCES)

_PROCESS_OUTPUTS = list(_NORMALIZED["procesos"][0]) + ["fecha_corte_datos"]
DIALECT_PARITY = "SELECT columna, CAST(CASE WHEN columna = 'desc_url_proceso' THEN 2 * (SELECT count(*) FROM procesos " \
                 "WHERE urlproceso.url IS NOT NULL) ELSE 0 END AS BIGINT) AS filas_distintas FROM (VALUES " + \
                 ", ".join(f"('{c}')" for c in _PROCESS_OUTPUTS) + ") AS v(columna)"

# Suppliers linked through shared portfolios: reachability by a recursive query, the
# group is the smallest reachable supplier id.
CO_BIDDING_GROUPS = "WITH RECURSIVE " + PRELUDE.strip() + """,
E AS (SELECT DISTINCT id_nit_proveedor AS s, id_proceso_compra AS p FROM O
      WHERE id_nit_proveedor IS NOT NULL AND id_proceso_compra IS NOT NULL),
N AS (SELECT DISTINCT id_nit_proveedor AS s FROM O WHERE id_nit_proveedor IS NOT NULL),
ADJ AS (SELECT a.s AS x, b.s AS y FROM E a JOIN E b ON a.p = b.p UNION SELECT s, s FROM N),
R(a, b) AS (SELECT x, y FROM ADJ UNION SELECT R.a, ADJ.y FROM R JOIN ADJ ON R.b = ADJ.x),
G AS (SELECT a AS id_nit_proveedor, min(b) AS grupo FROM R GROUP BY a)
SELECT id_nit_proveedor, grupo, count(*) OVER (PARTITION BY grupo) AS tamano_grupo FROM G"""

# Lower quantiles: the value at rank ceil(q * n) of the sorted awarded amounts of a year
# (rank computed in double precision).
AWARD_AMOUNT_QUANTILES = _with("""
X AS (SELECT CAST(year(fecha_publicacion) AS INTEGER) AS anio, monto_total_adjudicado AS m FROM PD
      WHERE monto_total_adjudicado > 0),
G AS (SELECT anio, count(*) AS procesos, list_sort(list(m)) AS v FROM X GROUP BY anio)
SELECT anio, procesos,
       CAST(v[CAST(greatest(1, ceil(CAST(0.5 AS DOUBLE) * procesos)) AS BIGINT)] AS DECIMAL(30,3)) AS p50,
       CAST(v[CAST(greatest(1, ceil(CAST(0.9 AS DOUBLE) * procesos)) AS BIGINT)] AS DECIMAL(30,3)) AS p90,
       CAST(v[CAST(greatest(1, ceil(CAST(0.99 AS DOUBLE) * procesos)) AS BIGINT)] AS DECIMAL(30,3)) AS p99
FROM G""")


# ---------------------------------------------------------------- investigations

def _bare(x):
    return f"regexp_replace(upper(strip_accents({x})), '[^A-Z0-9]', '', 'g')"


# All pairs of names are compared.
MISSPELT_SANCTION_MATCHES = _with(f"""
LN AS (SELECT 'multa' AS lista, k AS nombre_listado, {_bare('k')} AS a FROM FN UNION SELECT 'obra', k, {_bare('k')} FROM OB
       UNION SELECT 'fiscal', k, {_bare('k')} FROM RF),
SN AS (SELECT nombre_proveedor, {_bare('nombre_proveedor')} AS b, count(DISTINCT id_proceso) AS procesos FROM P
       WHERE nombre_proveedor NOT IN ('NO ADJUDICADO', 'NO DEFINIDO') GROUP BY ALL)
SELECT lista, nombre_listado, nombre_proveedor, CAST(levenshtein(a, b) AS INTEGER) AS distancia, procesos
FROM LN JOIN SN ON abs(length(a) - length(b)) <= 1 AND levenshtein(a, b) <= 1 WHERE a <> '' AND b <> '' AND nombre_listado <> nombre_proveedor""")

_US_24H, _US_12H = ("'[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2}" + end for end in ("'", " [AP]M'"))


def _day(x):
    """The calendar day of a month-first date with a 24- or 12-hour clock."""
    return (f"CAST(CASE WHEN regexp_full_match({_t(x)}, {_US_24H}) THEN try_strptime({_t(x)}, '%m/%d/%Y %H:%M:%S') "
            f"WHEN regexp_full_match({_t(x)}, {_US_12H}) THEN try_strptime({_t(x)}, '%m/%d/%Y %I:%M:%S %p') END AS DATE)")


# Every award is compared with every listing of its supplier.
AWARDS_WHILE_LISTED = f"""
WITH A AS (SELECT DISTINCT {_t('id_del_proceso')} AS id_proceso, {_t('nit_del_proveedor_adjudicado')} AS id_nit_proveedor,
                  {_name('nombre_del_proveedor')} AS nombre_proveedor, {_mdy('fecha_adjudicacion')} AS fecha_adjudicacion FROM procesos),
C AS (SELECT {_t('numero_identificacion')} AS a, {_t('nit')} AS b, CASE WHEN {_t('fecha_cancelacion')} >= '1959' THEN
             CAST(try_strptime({_t('fecha_cancelacion')}, '%Y%m%d') AS DATE) END AS desde FROM camara_comercio WHERE {_t('estado_matricula')} = 'CANCELADA'),
L AS (SELECT 'pep' AS lista, {_t('numero_documento')} AS k, {_day('fecha_vinculacion')} AS desde, {_day('fecha_desvinculacion')} AS hasta FROM pep_registro
      UNION ALL SELECT 'puesto', {_t('identificacion_funcionario')}, {_day('fecha_vinculacion')}, NULL FROM puestos_sensibles
      UNION ALL SELECT 'multa', {_name('nombre_proveedor_objeto_de_la_multa')}, {_day('fecha_evento')}, NULL FROM multas
      UNION ALL SELECT 'matricula', a, desde, NULL FROM C UNION ALL SELECT 'matricula', b, desde, NULL FROM C)
SELECT id_proceso, id_nit_proveedor, nombre_proveedor, fecha_adjudicacion, lista, min(desde) AS desde,
       CAST(fecha_adjudicacion - min(desde) AS INTEGER) AS dias
FROM A JOIN L ON k = CASE WHEN lista = 'multa' THEN nombre_proveedor ELSE id_nit_proveedor END
WHERE id_nit_proveedor NOT IN ('No Definido', 'No Adjudicado') AND desde <= fecha_adjudicacion AND (hasta IS NULL OR fecha_adjudicacion <= hasta)
GROUP BY id_proceso, id_nit_proveedor, nombre_proveedor, fecha_adjudicacion, lista"""

_TYPED_AWARD = f"""SELECT {_t('id_del_proceso')} AS id_proceso, {_t('id_del_portafolio')} AS id_portafolio, {_t('nit_entidad')} AS id_nit_entidad,
    {_t('nit_del_proveedor_adjudicado')} AS id_nit_proveedor, {_name('nombre_del_proveedor')} AS nombre_proveedor,
    {_t('nombre_del_procedimiento')} AS nombre_contrato, {_mdy('fecha_de_publicacion_del')} AS fecha_publicacion, {_money('precio_base')} AS monto_precio_base,
    {_money('valor_total_adjudicacion')} AS monto_total_adjudicado, {_t('modalidad_de_contratacion')} AS tipo_contratacion FROM """

SPLIT_AWARDS = f"""
WITH A AS ({_TYPED_AWARD} procesos UNION ALL {_TYPED_AWARD} pae_processes),
U AS (SELECT * FROM A QUALIFY row_number() OVER (PARTITION BY id_proceso ORDER BY monto_precio_base DESC NULLS LAST, id_portafolio NULLS LAST,
        id_nit_entidad NULLS LAST, id_nit_proveedor NULLS LAST, nombre_proveedor NULLS LAST, fecha_publicacion NULLS LAST,
        monto_total_adjudicado NULLS LAST, nombre_contrato NULLS LAST, tipo_contratacion NULLS LAST) = 1),
X AS (SELECT {_t('nit_entidad')} AS e, {_t('modalidad_de_contratacion')} AS t, trim(CAST(anio AS VARCHAR)) AS y, min({_money('valor_maximo')}) AS limite
      FROM umbrales_modalidad GROUP BY ALL),
C AS (SELECT U.* FROM U JOIN X ON e = id_nit_entidad AND t = tipo_contratacion AND y = CAST(year(fecha_publicacion) AS VARCHAR)
      WHERE id_nit_proveedor NOT IN ('No Definido', 'No Adjudicado') AND 10 * monto_precio_base >= 9 * limite AND monto_precio_base < limite),
S AS (SELECT *, coalesce(fecha_publicacion - lag(fecha_publicacion) OVER w > 30, false) AS nuevo FROM C
      WINDOW w AS (PARTITION BY id_nit_entidad, id_nit_proveedor, tipo_contratacion ORDER BY fecha_publicacion, id_proceso)),
R AS (SELECT *, count(*) FILTER (WHERE nuevo) OVER w AS serie FROM S
      WINDOW w AS (PARTITION BY id_nit_entidad, id_nit_proveedor, tipo_contratacion ORDER BY fecha_publicacion, id_proceso))
SELECT id_nit_entidad, id_nit_proveedor, tipo_contratacion, min(fecha_publicacion) AS fecha_inicio, max(fecha_publicacion) AS fecha_fin,
       count(*) AS adjudicaciones, CAST(sum(monto_precio_base) AS DECIMAL(38,3)) AS monto_total
FROM R GROUP BY id_nit_entidad, id_nit_proveedor, tipo_contratacion, serie HAVING count(*) >= 3"""

BID_ROTATION_PATTERNS = _with("""
B AS (SELECT DISTINCT id_proceso_compra, id_nit_proveedor AS otro FROM O WHERE id_nit_proveedor NOT IN ('No Definido', 'No Adjudicado')),
C AS (SELECT id_nit_entidad, least(id_nit_proveedor, otro) AS proveedor_a, greatest(id_nit_proveedor, otro) AS proveedor_b,
             id_nit_proveedor AS ganador, fecha_publicacion, id_portafolio
      FROM PF JOIN B ON id_proceso_compra = id_portafolio WHERE id_nit_proveedor NOT IN ('No Definido', 'No Adjudicado') AND id_nit_proveedor <> otro),
T AS (SELECT *, lag(ganador) OVER (PARTITION BY id_nit_entidad, proveedor_a, proveedor_b ORDER BY fecha_publicacion NULLS LAST, id_portafolio) AS anterior FROM C)
SELECT id_nit_entidad, proveedor_a, proveedor_b, count(*) AS disputados, count(*) FILTER (WHERE ganador = proveedor_a) AS ganados_a,
       count(*) FILTER (WHERE ganador = proveedor_b) AS ganados_b, count(*) FILTER (WHERE ganador <> anterior) AS turnos
FROM T GROUP BY ALL HAVING ganados_a > 0 AND ganados_b > 0""")

BUYER_RED_FLAGS = f"""
WITH {PRELUDE.strip()},
G AS (SELECT id_nit_entidad FROM ({REPEAT_AWARD_GROUPS})),
CO AS (SELECT id_proceso FROM ({COSTLY_OFFER_EVIDENCE})),
SD AS (SELECT id_proceso FROM ({SHORT_DELIVERY_CONTRACTS})),
LS AS (SELECT id_nit_proveedor FROM ({SUPPLIER_RISK_PROFILE}) WHERE listas >= 1),
ON1 AS (SELECT id_proceso_compra FROM O GROUP BY 1 HAVING count(DISTINCT id_nit_proveedor) = 1)
SELECT id_nit_entidad, count(*) AS adjudicaciones, CAST(sum(monto_precio_base) AS DECIMAL(38,3)) AS monto_total,
       (SELECT count(*) FROM G WHERE G.id_nit_entidad = AW.id_nit_entidad) AS grupos_repetidos,
       count(*) FILTER (WHERE id_proceso IN (FROM CO)) AS ofertas_costosas, count(*) FILTER (WHERE id_proceso IN (FROM SD)) AS entregas_incompletas,
       count(*) FILTER (WHERE id_nit_proveedor IN (FROM LS)) AS proveedor_listado,
       count(*) FILTER (WHERE id_portafolio IN (SELECT id_proceso_compra FROM ON1 WHERE id_proceso_compra IS NOT NULL)) AS oferente_unico
FROM AW GROUP BY id_nit_entidad"""

PROGRAMME_PURCHASE_SCREENING = _with(f"""
B AS (SELECT canal, id_registro, id_nit_proveedor, nombre_proveedor, max(monto) AS monto FROM (
        SELECT 'pae' AS canal, {_t('id_del_proceso')} AS id_registro, {_t('nit_del_proveedor_adjudicado')} AS id_nit_proveedor,
               {_name('nombre_del_proveedor')} AS nombre_proveedor, {_money('valor_total_adjudicacion')} AS monto FROM pae_processes
        UNION ALL SELECT 'tienda', {_t('identificador_de_la_orden')}, {_t('nit_proveedor')}, {_name('proveedor')}, {_money('total')} FROM store_orders) GROUP BY ALL),
L AS (SELECT 'contratos con proveedores inactivos' AS nombre_indicador, 'id' AS por, k FROM KC
      UNION SELECT 'contratos con proveedores PEP', 'id', id_nit_pep FROM PEP
      UNION SELECT 'contratos con proveedores con puestos sensibles', 'id', id_nit_identificacion FROM SP
      UNION SELECT 'contratistas con contratos cancelados', 'id', k FROM CC UNION SELECT 'inhabilitados por multa', 'nombre', k FROM FN
      UNION SELECT 'inhabilitados por obras inconclusas', 'nombre', k FROM OB UNION SELECT 'inhabilitados por responsabilidad fiscal', 'nombre', k FROM RF)
SELECT canal, id_registro, id_nit_proveedor, nombre_proveedor, nombre_indicador, monto,
       coalesce(id_nit_proveedor IN (SELECT {_t('nit')} FROM proveedores), false) AS registrado
FROM B JOIN L ON k = CASE WHEN por = 'id' THEN id_nit_proveedor ELSE nombre_proveedor END""")
