"""Small raw export frames built inside tests. All names, ids and amounts are made up."""

from __future__ import annotations

import datetime as dt

from veeduria.plans.datasets import normalize

AS_OF = dt.date(2024, 1, 7)

PROCESS_KEYS = ["id_del_proceso", "id_del_portafolio", "nit_entidad", "nit_del_proveedor_adjudicado",
                "nombre_del_proveedor", "nombre_del_procedimiento", "fecha_de_publicacion_del", "precio_base",
                "valor_total_adjudicacion"]
OFFER_KEYS = ["id_del_proceso_de_compra", "identificador_de_la_oferta", "nit_del_proveedor", "nombre_proveedor",
              "fecha_de_registro", "valor_de_la_oferta", "nit_entidad_compradora"]


def process(pid, portfolio="CO1.BDOS.00000001", buyer="800000001", supplier="900000001", name="ACME SAS",
            title="obra", published="2022-03-01T00:00:00.000", price="10", awarded="10"):
    return (pid, portfolio, buyer, supplier, name, title, published, price, awarded)


def processes(spark, rows):
    return normalize(spark.createDataFrame(rows, ", ".join(f"{k} string" for k in PROCESS_KEYS)),
                     "processes", AS_OF)


def offers(spark, rows):
    return normalize(spark.createDataFrame(rows, ", ".join(f"{k} string" for k in OFFER_KEYS)), "offers", AS_OF)


def one_column(spark, dataset, key, values):
    df = spark.createDataFrame([(v,) for v in values], f"{key} string")
    return normalize(df, dataset, AS_OF)


def companies(spark, rows):
    df = spark.createDataFrame(rows, "numero_identificacion string, nit string, estado_matricula string")
    return normalize(df, "companies", AS_OF)


def deliveries(spark, rows):
    df = spark.createDataFrame(rows, "identificadorcontrato string, cantidadporrecibir string, cantidadrecibida string")
    return normalize(df, "deliveries", AS_OF)


EVENT_DDL = ("event_date date, event_time string, id_no_contrato string, id_nit_entidad string, "
             "id_nit_proveedor string, id_nit_empresa string, id_portafolio string, nombre_proveedor string, "
             "nombre_responsable_fiscal string, monto_contrato decimal(30,3)")


def event(cid, time="101500", day=dt.date(2024, 2, 5), buyer="800000001", supplier="900000001",
          company="900000001", name="ACME SAS", liable="NADIE", amount="50"):
    from decimal import Decimal
    return (day, time, cid, buyer, supplier, company, "00000001", name, liable,
            None if amount is None else Decimal(amount))


def events(spark, rows):
    return spark.createDataFrame(rows, EVENT_DDL)
