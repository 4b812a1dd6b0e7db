"""Declarative column maps for the thirteen procurement exports, and one normaliser.

Each dataset is a list of :class:`Field` entries: the output name, the parsing rule,
the header used by the CSV dialect of the export and, where it differs from the
header, the key used by the JSON dialect. :func:`normalize` resolves every field
against whichever columns the input carries (CSV headers or JSON keys, matched in a
case- and accent-insensitive way), applies the rule, and stamps the snapshot date.
Fields whose source column is absent are left out, so one map serves both dialects
and partial exports.

Normalisation is a single projection (plus one filter for the fiscal registry): it
runs map-side with no shuffle, so it scales with the number of input splits.
"""

from __future__ import annotations

import datetime as dt
import re
import unicodedata
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veeduria.functions import cleaning as c

SNAPSHOT_COLUMN = "fecha_corte_datos"


@dataclass(frozen=True)
class Field:
    out: str
    rule: str
    header: str
    key: str | None = None


def _f(out, rule, header, key=None):
    return Field(out, rule, header, key)


def key_form(label: str) -> str:
    """Canonical form of a header or key: accents removed, lower case, words joined by ``_``."""
    plain = unicodedata.normalize("NFKD", label)
    plain = "".join(ch for ch in plain if not unicodedata.combining(ch))
    return re.sub(r"[^a-z0-9]+", "_", plain.lower()).strip("_")


# Rules: text = trimmed; name = trimmed and upper-cased; raw = unchanged; code =
# number text to integer text; money/grouped_money/int/dec105/dec74 = numbers;
# date_* and ts_* = dates and zone-free timestamps; url = process URL as text.
def _apply(rule: str, col: Column, dtype) -> Column:
    if rule == "text":
        return c.text(col)
    if rule == "name":
        return c.name(col)
    if rule == "raw":
        return col
    if rule == "code":
        return c.code(col)
    if rule == "money":
        return c.money(col)
    if rule == "grouped_money":
        return c.grouped_money(col)
    if rule == "int":
        return c.parse_int(col)
    if rule == "dec105":
        return c.parse_decimal(col, 10, 5)
    if rule == "dec74":
        return c.parse_decimal(col, 7, 4)
    if rule == "date_mdy":
        return c.month_first_date(col)
    if rule == "date_dmy":
        return c.day_first_date(col)
    if rule == "date_iso":
        return c.iso_date(col)
    if rule == "date_ymd8":
        return c.compact_registry_date(col)
    if rule == "ts_mdy":
        return c.wall_clock(col, c.MONTH_FIRST_24H)
    if rule == "ts_mdy_12h":
        return c.wall_clock(col, c.MONTH_FIRST_24H, c.MONTH_FIRST_12H)
    if rule == "ts_dmy_or_iso":
        return c.wall_clock(col, c.DAY_FIRST_24H, c.ISO_T_OPTIONAL_FRACTION)
    if rule == "ts_mdy_or_iso":
        return c.wall_clock(col, c.MONTH_FIRST_24H, c.ISO_T_OPTIONAL_FRACTION)
    if rule == "ts_fraction":
        return c.wall_clock(col, c.ISO_SPACE_OPTIONAL_FRACTION)
    if rule == "ts_fraction_typo":
        return c.without_typo_years(c.wall_clock(col, c.ISO_SPACE_OPTIONAL_FRACTION))
    if rule == "ts_slashed":
        return c.wall_clock(col, c.SLASHED_YMD_24H)
    if rule == "url":
        return c.url_text(col, dtype)
    raise ValueError(f"unknown rule {rule}")


# Output type of each rule, used for empty inputs and for reading snapshots back.
RULE_TYPES = {
    "text": "string", "name": "string", "raw": "string", "code": "string", "url": "string",
    "money": "decimal(30,3)", "grouped_money": "decimal(30,3)", "int": "int",
    "dec105": "decimal(10,5)", "dec74": "decimal(7,4)",
    "date_mdy": "date", "date_dmy": "date", "date_iso": "date", "date_ymd8": "date",
    "ts_mdy": "timestamp_ntz", "ts_mdy_12h": "timestamp_ntz", "ts_dmy_or_iso": "timestamp_ntz",
    "ts_mdy_or_iso": "timestamp_ntz", "ts_fraction": "timestamp_ntz",
    "ts_fraction_typo": "timestamp_ntz", "ts_slashed": "timestamp_ntz",
}


@dataclass(frozen=True)
class Dataset:
    name: str
    fields: tuple
    partitions: tuple = ()
    defaults: tuple = ()      # (output, value) for NULL values after parsing
    keep_if_null: str | None = None   # keep only rows whose source column is NULL
    derived: tuple = ()       # (output, function of the parsed frame, type, source output)


PROCESSES_FIELDS = (
    _f("nombre_entidad", "text", "Entidad"),
    _f("id_nit_entidad", "text", "Nit Entidad"),
    _f("nombre_depto_entidad", "text", "Departamento Entidad"),
    _f("nombre_ciudad_entidad", "text", "Ciudad Entidad"),
    _f("tipo_orden_territorial_entidad", "text", "OrdenEntidad"),
    _f("tipo_centralizada", "text", "Entidad Centralizada", "codigo_pci"),
    _f("id_proceso", "text", "ID del Proceso"),
    _f("id_referencia", "text", "Referencia del Proceso"),
    _f("id_unidad_pci", "text", "PCI", "ppi"),
    _f("id_portafolio", "text", "ID del Portafolio"),
    _f("nombre_contrato", "text", "Nombre del Procedimiento"),
    _f("desc_contrato", "text", "Descripción del Procedimiento", "descripci_n_del_procedimiento"),
    _f("tipo_fase", "text", "Fase"),
    _f("fecha_publicacion", "date_mdy", "Fecha de Publicacion del Proceso", "fecha_de_publicacion_del"),
    _f("fecha_actualizacion", "date_mdy", "Fecha de Ultima Publicación", "fecha_de_ultima_publicaci"),
    _f("fecha_planeacion_pre", "date_mdy", "Fecha de Publicacion (Fase Planeacion Precalificacion)"),
    _f("fecha_seleccion_pre", "date_mdy", "Fecha de Publicacion (Fase Seleccion Precalificacion)"),
    _f("fecha_manifestacion_int", "date_mdy", "Fecha de Publicacion (Manifestacion de Interes)", "fecha_de_publicacion"),
    _f("fecha_fase_borrador", "date_mdy", "Fecha de Publicacion (Fase Borrador)", "fecha_de_publicacion_fase_2"),
    _f("fecha_seleccion", "date_mdy", "Fecha de Publicacion (Fase Seleccion)", "fecha_de_publicacion_fase_3"),
    _f("monto_precio_base", "money", "Precio Base"),
    _f("tipo_contratacion", "text", "Modalidad de Contratacion"),
    _f("desc_modalidad_contrato", "text", "Justificación Modalidad de Contratación", "justificaci_n_modalidad_de"),
    _f("cantidad_duracion", "text", "Duracion"),
    _f("tipo_duracion", "text", "Unidad de Duracion"),
    _f("fecha_recep_resp", "date_mdy", "Fecha de Recepcion de Respuestas", "fecha_de_recepcion_de"),
    _f("fecha_apert_resp", "date_mdy", "Fecha de Apertura de Respuesta"),
    _f("fecha_apert_efect", "date_mdy", "Fecha de Apertura Efectiva"),
    _f("nombre_ciudad_unidad", "text", "Ciudad de la Unidad de Contratación", "ciudad_de_la_unidad_de"),
    _f("nombre_unidad_contr", "text", "Nombre de la Unidad de Contratación", "nombre_de_la_unidad_de"),
    _f("cantidad_prov_invitados", "text", "Proveedores Invitados"),
    _f("cantidad_porv_directos", "text", "Proveedores con Invitacion Directa", "proveedores_con_invitacion"),
    _f("cantidad_visualizaciones", "text", "Visualizaciones del Procedimiento", "visualizaciones_del"),
    _f("cantidad_prov_interesados", "text", "Proveedores que Manifestaron Interes", "proveedores_que_manifestaron"),
    _f("cantidad_resp_proced", "text", "Respuestas al Procedimiento"),
    _f("cantidad_resp_externas", "text", "Respuestas Externas"),
    _f("cantidad_resp_direct", "text", "Conteo de Respuestas a Ofertas"),
    _f("cantidad_prov_unicos", "text", "Proveedores Unicos con Respuestas", "proveedores_unicos_con"),
    _f("cantidad_lotes", "text", "Numero de Lotes"),
    _f("tipo_estado_proced", "text", "Estado del Procedimiento"),
    _f("id_estado_proced", "text", "ID Estado del Procedimiento"),
    _f("tipo_respuesta_adjudicado", "text", "Adjudicado"),
    _f("id_adjudicado", "text", "ID Adjudicacion"),
    _f("id_proveedor_secop", "text", "CodigoProveedor"),
    _f("nombre_depto_prov", "text", "Departamento Proveedor"),
    _f("nombre_ciudad_prov", "text", "Ciudad Proveedor"),
    _f("fecha_adjudicacion", "date_mdy", "Fecha Adjudicacion"),
    _f("monto_total_adjudicado", "money", "Valor Total Adjudicacion"),
    _f("nombre_usuario_adjor", "text", "Nombre del Adjudicador"),
    _f("nombre_proveedor", "name", "Nombre del Proveedor Adjudicado", "nombre_del_proveedor"),
    _f("id_nit_proveedor", "text", "NIT del Proveedor Adjudicado"),
    _f("id_codigo_categoria", "text", "Codigo Principal de Categoria"),
    _f("tipo_estado_apertura", "text", "Estado de Apertura del Proceso"),
    _f("tipo_contrato", "text", "Tipo de Contrato"),
    _f("tipo_sub_contrato", "text", "Subtipo de Contrato"),
    _f("tipo_cat_ad", "text", "Categorias Adicionales"),
    _f("desc_url_proceso", "url", "URLProceso"),
    _f("id_entidad", "text", "Codigo Entidad"),
    _f("tipo_estado_resumen", "text", "Estado Resumen", "estadoresumen"),
)

OFFERS_FIELDS = (
    _f("fecha_registro_oferta", "date_dmy", "Fecha de Registro"),
    _f("desc_oferta", "text", "Referencia de la Oferta"),
    _f("id_oferta", "text", "Identificador de la Oferta"),
    _f("monto_oferta", "money", "Valor de la Oferta"),
    _f("nombre_entidad", "text", "Entidad Compradora"),
    _f("id_nit_entidad", "text", "NIT Entidad Compradora"),
    _f("desc_moneda_monto", "text", "Moneda"),
    _f("desc_contrato", "text", "Descripcion del Procedimiento"),
    _f("id_referencia", "text", "Referencia del Proceso"),
    _f("id_proceso_compra", "text", "ID del Proceso de Compra"),
    _f("tipo_contratacion", "text", "Modalidad"),
    _f("tipo_invitacion_directa", "text", "Invitacion Directa"),
    _f("nombre_proveedor", "name", "Nombre Proveedor"),
    _f("id_nit_proveedor", "text", "NIT del Proveedor"),
    _f("id_entidad", "text", "Codigo Entidad"),
    _f("id_proveedor_secop", "text", "Codigo Proveedor"),
)

CANCELLED_CONTRACTS_FIELDS = (
    _f("id_contrato", "text", "ID Contrato"),
    _f("nombre_entidad", "text", "Nombre Entidad"),
    _f("id_nit_entidad", "text", "Nit Entidad"),
    _f("nombre_depto_entidad", "text", "Departamento"),
    _f("nombre_ciudad_datos", "text", "Ciudad"),
    _f("nombre_localizacion_datos", "text", "Localización", "Localizaci_n"),
    _f("tipo_orden_territorial_entidad", "text", "Orden"),
    _f("nombre_sector_entidad", "text", "Sector"),
    _f("nombre_rama_entidad", "text", "Rama"),
    _f("tipo_centralizada", "text", "Entidad Centralizada"),
    _f("id_proceso_compra", "text", "Proceso de Compra"),
    _f("id_ref_contrato", "text", "Referencia del Contrato"),
    _f("tipo_estado_contrato", "text", "Estado Contrato"),
    _f("id_codigo_cat_principal", "text", "Codigo de Categoria Principal"),
    _f("desc_proceso", "text", "Descripcion del Proceso"),
    _f("tipo_contrato", "text", "Tipo de Contrato"),
    _f("tipo_modalidad_contrato", "text", "Modalidad de Contratacion"),
    _f("desc_justificacion_mod_cont", "text", "Justificacion Modalidad de Contratacion", "justificacion_modalidad_de"),
    _f("fecha_firma", "date_dmy", "Fecha de Firma"),
    _f("fecha_inicio_contrato", "date_dmy", "Fecha de Inicio del Contrato"),
    _f("fecha_fin_contrato", "date_dmy", "Fecha de Fin del Contrato"),
    _f("fecha_inicio_ejecucion", "date_dmy", "Fecha de Inicio de Ejecucion"),
    _f("fecha_fin_ejecucion", "date_dmy", "Fecha de Fin de Ejecucion"),
    _f("tipo_condicion_entrega", "text", "Condiciones de Entrega"),
    _f("tipo_identificacion_proveedor", "text", "TipoDocProveedor"),
    _f("id_proveedor", "text", "Documento Proveedor"),
    _f("nombre_proveedor", "name", "Proveedor Adjudicado"),
    _f("tipo_marca_grupo", "text", "Es Grupo"),
    _f("tipo_marca_pyme", "text", "Es Pyme"),
    _f("tipo_habilita_pago_adel", "text", "Habilita Pago Adelantado"),
    _f("tipo_liquidacion", "text", "Liquidación", "liquidaci_n"),
    _f("tipo_obligacion_ambiental", "text", "Obligación Ambiental", "obligaci_n_ambiental"),
    _f("tipo_obligacion_postconsumo", "text", "Obligaciones Postconsumo"),
    _f("tipo_reversion", "text", "Reversion"),
    _f("id_origen_recurso", "text", "Origen de los Recursos"),
    _f("id_destino_gasto", "text", "Destino Gasto"),
    _f("monto_contrato", "money", "Valor del Contrato"),
    _f("monto_pago_adelanto", "money", "Valor de pago adelantado"),
    _f("monto_pagado", "money", "Valor Pagado"),
    _f("monto_facturado", "money", "Valor Facturado"),
    _f("monto_pendiente_pago", "money", "Valor Pendiente de Pago"),
    _f("monto_amortizado", "money", "Valor Amortizado"),
    _f("monto_pendiente_amorti", "money", "Valor Pendiente de Amortizacion", "valor_pendiente_de"),
    _f("monto_pendiente_ejecucion", "money", "Valor Pendiente de Ejecucion"),
    _f("id_estado_bpin", "text", "Estado BPIN"),
    _f("id_bpin", "text", "Código BPIN", "c_digo_bpin"),
    _f("fecha_anio_bpin", "text", "Anno BPIN"),
    _f("monto_saldo_cdp", "money", "Saldo CDP"),
    _f("monto_saldo_vigencia", "money", "Saldo Vigencia"),
    _f("tipo_marca_postconflicto", "text", "EsPostConflicto"),
    _f("numero_adicion_dias", "text", "Días Adicionados", "d_as_adicionados"),
    _f("tipo_puntos_acuerdo", "text", "Puntos del Acuerdo"),
    _f("id_pilares_acuerdo", "text", "Pilares del Acuerdo"),
    _f("nombre_representante_legal", "name", "Nombre Representante Legal"),
    _f("nombre_nacionalidad_rep_leg", "name", "Nacionalidad Representante Legal", "nacionalidad_representante"),
    _f("desc_direccion_rep_legal", "text", "Domicilio Representante Legal"),
    _f("tipo_id_rep_legal", "text", "Tipo de Identificación Representante Legal", "tipo_de_identificaci_n"),
    _f("id_nit_rep_legal", "text", "Identificación Representante Legal", "identificaci_n_representante"),
    _f("tipo_genero_rep_legal", "text", "Género Representante Legal", "g_nero_representante_legal"),
    _f("desc_url_proceso", "url", "URLProceso"),
    _f("monto_pgn", "money", "Presupuesto General de la Nacion – PGN", "presupuesto_general_de_la"),
    _f("monto_gral_participantes", "money", "Sistema General de Participaciones", "sistema_general_de"),
    _f("monto_gral_regalias", "money", "Sistema General de Regalías", "sistema_general_de_regal"),
    _f("monto_recursos_territorios", "money",
       "Recursos Propios (Alcaldías, Gobernaciones y Resguardos Indígenas)", "recursos_propios_alcald_as"),
    _f("monto_recursos_credito", "money", "Recursos de Credito"),
    _f("monto_recursos_propios", "money", "Recursos Propios"),
    _f("fecha_modificacion", "ts_dmy_or_iso", "FechaModificacion"),
    _f("id_entidad", "text", "Codigo Entidad"),
    _f("id_proveedor_secop", "text", "Codigo Proveedor"),
)

COMPANIES_FIELDS = (
    _f("id_camara", "text", "codigo_camara"),
    _f("nombre_camara", "name", "camara_comercio"),
    _f("id_matricula_mercantil", "text", "matricula"),
    _f("id_inscripcion_proponente", "name", "inscripcion_proponente"),
    _f("nombre_razon_social", "name", "razon_social"),
    _f("nombre_primer_apellido", "name", "primer_apellido"),
    _f("nombre_segundo_apellido", "name", "segundo_apellido"),
    _f("nombre_primero", "name", "primer_nombre"),
    _f("nombre_segundo", "name", "segundo_nombre"),
    _f("nombre_sigla", "name", "sigla"),
    _f("codigo_clase_identificacion", "text", "codigo_clase_identificacion"),
    _f("tipo_identificacion", "text", "clase_identificacion"),
    _f("id_empresa", "text", "numero_identificacion"),
    _f("id_nit_empresa", "text", "nit"),
    _f("id_digito_verificacion", "text", "digito_verificacion"),
    _f("id_ciiu_principal", "text", "cod_ciiu_act_econ_pri"),
    _f("id_ciiu_secundaria", "text", "cod_ciiu_act_econ_sec"),
    _f("id_ciiu_terciaria", "text", "ciiu3"),
    _f("id_ciiu_cuaternaria", "text", "ciiu4"),
    _f("fecha_matricula", "date_ymd8", "fecha_matricula"),
    _f("fecha_ultima_renovacion", "date_ymd8", "fecha_renovacion"),
    _f("fecha_anio_renovado", "text", "ultimo_ano_renovado"),
    _f("fecha_vigencia", "date_ymd8", "fecha_vigencia"),
    _f("fecha_cancelacion", "date_ymd8", "fecha_cancelacion"),
    _f("codigo_tipo_sociedad", "text", "codigo_tipo_sociedad"),
    _f("tipo_sociedad", "text", "tipo_sociedad"),
    _f("codigo_organziacion", "text", "codigo_organizacion_juridica"),
    _f("tipo_organizacion", "text", "organizacion_juridica"),
    _f("codigo_categoria_matricula", "text", "codigo_categoria_matricula"),
    _f("categoria_matricula", "text", "categoria_matricula"),
    _f("codigo_estado_matricula", "text", "codigo_estado_matricula"),
    _f("tipo_estado_matricula", "text", "estado_matricula"),
    _f("tipo_identificacion_rep_leg", "text", "clase_identificacion_RL"),
    _f("id_nit_rep_leg", "text", "Num Identificacion Representante Legal"),
    _f("nombre_rep_leg", "name", "Representante Legal"),
    _f("fecha_acutalizacion", "ts_slashed", "fecha_actualizacion"),
)

PEP_FIELDS = (
    _f("id_nit_pep", "text", "NUMERO_DOCUMENTO"),
    _f("nombre_pep", "name", "NOMBRE_PEP"),
    _f("nombre_cargo_pep", "text", "DENOMINACION_CARGO"),
    _f("nombre_entidad", "text", "NOMBRE_ENTIDAD"),
    _f("fecha_vinculacion", "ts_mdy_12h", "FECHA_VINCULACION"),
    _f("fecha_desvinculacion", "ts_mdy_12h", "FECHA_DESVINCULACION"),
    _f("desc_url_hoja_vida_pep", "text", "ENLACE_HOJA_VIDA_SIGEP"),
)

SENSITIVE_POSTS_FIELDS = (
    _f("tipo_identificacion", "text", "TIPO_DCTO"),
    _f("id_nit_identificacion", "text", "IDENTIFICACION_FUNCIONARIO"),
    _f("nombre_empleado", "name", "NOMBRE_COMPLETO"),
    _f("desc_sexo_empleado", "text", "SEXO"),
    _f("nombre_nacionalidad_empleado", "text", "NACIONALIDAD"),
    _f("nombre_mcpio_empleado", "text", "MUNICIPIO_NACIMIENTO"),
    _f("nombre_depto_empleado", "text", "DPTO_NACIMIENTO"),
    _f("numero_meses_exp_pub", "text", "MESES_EXPERIENCIA_PUBLICO"),
    _f("numero_meses_exp_priv", "text", "MESES_EXPERIENCIA_PRIVADO"),
    _f("numero_meses_exp_ind", "text", "MESES_EXP_NEG_PROPIO"),
    _f("numero_meses_exp_doc", "text", "MESES_EXPERIENCIA_DOCENTE"),
    _f("tipo_nivel_educativo", "text", "NIVEL_ACADEMICO"),
    _f("tipo_nivel_formacion", "text", "NIVEL_FORMACION"),
    _f("id_entidad", "text", "COD_INSTITUCION"),
    _f("nombre_entidad", "text", "NOMBRE_INSTITUCION"),
    _f("nombre_mcpio_entidad", "text", "MUNICIPIO_INSTITUCION"),
    _f("nombre_depto_entidad", "text", "DPTO_INSTITUCION"),
    _f("tipo_orden_territorial_entidad", "text", "ORDEN"),
    _f("tipo_sector_admin", "text", "SECTOR_ADMTIVO"),
    _f("tipo_naturaleza", "text", "NATURALEZA_JURIDICA"),
    _f("nombre_rama_entidad", "text", "CLASIFICACION_ORGANICA"),
    _f("tipo_nivel_jerarquico", "text", "NIVEL_JERARQUICO_EMPLEO"),
    _f("tipo_nombramiento", "text", "TIPO_NOMBRAMIENTO"),
    _f("nombre_cargo", "text", "DENOMINACION_EMPLEO_ACTUAL"),
    _f("tipo_dependencia", "text", "DEPENDENCIA_EMPLEO_ACTUAL"),
    _f("monto_asignacion_salarial", "grouped_money", "ASIG_BASICA"),
    _f("fecha_vinculacion", "ts_mdy", "FECHA_VINCULACION"),
)

FINES_FIELDS = (
    _f("numero_registro", "text", "_c0"),
    _f("id_proceso", "text", "ID Proceso"),
    _f("id_referencia", "text", "Referencia Proceso"),
    _f("id_contrato", "text", "ID Contrato"),
    _f("id_entidad", "text", "Codigo Entidad Creadora"),
    _f("nombre_entidad", "name", "Nombre Entidad Creadora"),
    _f("id_contratista", "text", " Codigo Proveedor Objeto de la Multa"),
    _f("nombre_contratista_sancionado", "name", "Nombre Proveedor Objeto de la Multa"),
    _f("monto_sancion", "money", "Valor"),
    _f("monto_sancion_pagado", "money", "Valor Pagado"),
    _f("fecha_registro_sanacion", "ts_mdy", "Fecha Evento"),
    _f("tipo_aplica_garantia", "text", "Aplico Garantias"),
    _f("codigo_acto", "text", "Numero de Acto"),
    _f("tipo_sancion", "text", "Tipo de Sancion"),
    _f("desc_otro_sancion", "text", "Descripcion Otro Tipo De Sancion"),
    _f("tipo_estado", "text", "Estado"),
    _f("tipo_multa", "text", "Tipo"),
    _f("numero_version", "text", "Numero de Version"),
)

UNFINISHED_WORKS_FIELDS = (
    _f("numero_registro", "text", "_c0"),
    _f("id_entidad", "text", "COD_ENTIDAD"),
    _f("id_obra", "text", "COD_OBRA"),
    _f("id_consecutivo", "text", "CONSECUTIVO"),
    _f("id_acta", "text", "NUMERO_ACTA_2011"),
    _f("fecha_acta", "date_iso", "FECHA_2011"),
    _f("desc_compromiso", "text", "COMPROMISOS_2011"),
    _f("id_nit_entidad", "tax_id", "ENTIDAD_2010"),
    _f("id_proceso", "text", "NUMERO_PROCESO_2010"),
    _f("tipo_obra_inconclusa", "text", "TIPO_2010"),
    _f("tipo_estado_contrato", "text", "ESTADO_2010"),
    _f("id_nit_aseguradora", "text", "NIT_ASEGURADORA_2009"),
    _f("nombre_aseguradora", "text", "NOMBRE_ASEGURADORA_2009"),
    _f("fecha_incio_asegurar", "date_iso", "FECHA_INICIO_2009"),
    _f("fecha_fin_asegurar", "date_iso", "FECHA_FIN_2009"),
    _f("id_poliza_seguro", "text", "NUMERO_POLIZA_2009"),
    _f("monto_asegurado", "money", "VALOR_ASEGURADO_2009"),
    _f("tipo_marca_garantia", "text", "TIPO_GARANTIA_2009"),
    _f("desc_riesgos_obra", "text", "RIESGOS_2009"),
    _f("tipo_marca_indemnizacion", "text", "INDEMNIZACION_2009"),
    _f("monto_indemnizado", "money", "VALOR_INDEMNIZADO_2009"),
    _f("monto_obra", "money", "VALOR_2008"),
    _f("fecha_indemnizacion", "date_iso", "FECHA_2008"),
    _f("tipo_marca_estado_presupuesto", "text", "ESTADO_PRESUPUESTO_2008"),
    _f("fecha_licencia", "date_iso", "FECHA_2007"),
    _f("id_nit_autoridad", "text", "AUTORIDAD_2007"),
    _f("id_licencia_construccion", "text", "NUMERO_LICENCIA_2007"),
    _f("nombre_rol", "text", "ROL_2006"),
    _f("tipo_identificacion", "text", "TIPO_IDENTIFICACION_2006"),
    _f("id_rol", "text", "IDENTIFICACION_2006"),
    _f("nombre_rol_1", "text", "NOMBRE_2006"),
    _f("desc_origen_recuros", "text", "FUENTE_2005"),
    _f("por_origen_recursos", "text", "PORCENTAJE_2005"),
    _f("id_departamento", "code", "COD_DEPARTAMENTO_2004"),
    _f("nombre_departamento", "text", "DEPARTAMENTO_2004"),
    _f("id_ciudad", "code", "COD_CIUDAD_2004"),
    _f("nombre_ciudad", "text", "CIUDAD_2004"),
    _f("tipo_otro_si", "text", "OTROSI_2002"),
    _f("tipo_marca_modificacion", "text", "TIPO_MODIFICACION_2002"),
    _f("id_contrato", "text", "NUMERO_CONTRATO_2002"),
    _f("desc_justificacion_mod", "text", "JUSTIFICACION_2002"),
    _f("desc_objeto_contrato", "text", "OBJETO_2002"),
    _f("monto_contrato", "money", "VALOR_CONTRATO_2002"),
    _f("numero_dias_plazo", "int", "PLAZO_EN_DIAS_2002"),
    _f("tipo_marca_secop", "text", "ESTA_SECOP_2002"),
    _f("id_secop", "text", "CODIGO_SECOP_2002"),
    _f("desc_obra_inconclusa", "text", "DESCRIPCION_2007"),
    _f("desc_contrato", "text", "DESCRIPCION_2000"),
    _f("id_sector", "code", "COD_SECTOR_2000"),
    _f("nombre_sector", "text", "SECTOR_2000"),
    _f("nombre_grupo", "text", "GRUPO_2000"),
    _f("nombre_entidad", "text", "NOMBREENTIDAD_2000"),
    _f("numero_area_predio", "dec105", "AREA_PREDIO_2000"),
    _f("numero_area_contratada", "dec105", "AREA_CONTRATADA_2000"),
    _f("numero_area_construida", "dec105", "AREA_CONSTRUIDA_2000"),
    _f("por_ultimo_avance", "dec74", "ULTIMO_AVANCE_2000"),
    _f("monto_presupuesto_total", "money", "PRESUPUESTO_TOTAL_2000"),
    _f("id_matricula_inmobiliaria", "text", "MATRICULA_INMOBILIARIA_2000"),
    _f("id_catastral", "text", "CEDULA_CATASTRAL_2000"),
    _f("desc_motivo_estado", "text", "PORQUE_ESTADO_2000"),
    _f("desc_decision_administrativo", "text", "DECISION_ADMIN_2000"),
    _f("desc_acto_administrativo", "text", "ACTO_ADMINISTRATIVO_2000"),
    _f("tipo_obra", "text", "CLASE_OBRA_2000"),
    _f("tipo_marca_registro", "text", "ESTADO_REGISTRO_2000"),
    _f("nombre_origen_registro", "text", "ORIGEN_REGISTRO_2000"),
    _f("desc_reporte_obra", "text", "TIPO_REPORTE_2000"),
    _f("desc_motivo_no_uso", "text", "RAZ_NOUSO_2000"),
    _f("numero_latitud_inicial", "dec105", "LATITUDINICIAL_2000"),
    _f("numero_latitud_final", "dec105", "LATITUDFINAL_2000"),
    _f("numero_longitud_inicial", "dec105", "LONGITUDINICIAL_2000"),
    _f("numero_longitud_final", "dec105", "LONGITUDFINAL_2000"),
    _f("campo_libre", "text", "PR_INICIAL_2000"),
    _f("campo_libre_1", "text", "PR_INICIAL_M_2000"),
    _f("campo_libre_2", "text", "PR_FINAL_2000"),
    _f("campo_libre_3", "text", "PR_FINAL_M_2000"),
    _f("fecha_modificacion", "date_iso", "FECHA_INICIO_2002"),
    _f("id_nit_entidad_1", "tax_id", "NIT_2001"),
    _f("nombre_entidad_1", "text", "ENTIDAD_2001"),
    _f("desc_actualizacion_valor", "text", "DESCRIPCION_2003"),
    _f("monto_presupuesto_total_1", "money", "PRESUPUESTO_TOTAL_2000"),
    _f("monto_contrato_1", "money", "VALOR_2003"),
    _f("fecha_registro_valor", "date_iso", "FECHA_2003"),
)

FISCAL_LIABILITY_FIELDS = (
    _f("nombre_responsable_fiscal", "raw", "Responsable Fiscal"),
    _f("id_responsable_fiscal", "raw", "Tipo y Num Docuemento"),
    _f("nombre_entidad_afectada", "raw", "Entidad Afectada"),
    _f("tipo_respons_responsable_fiscal", "raw", "TR"),
    _f("cant_registros_responsable_fiscal", "int", "R"),
    _f("desc_apertura_sancion_colusion", "raw", "Ente que Reporta"),
    _f("nombre_depto_entidad", "raw", "Departamento"),
    _f("nombre_mcpio_entidad", "raw", "Municipio"),
)

DELIVERIES_FIELDS = (
    _f("id_contrato", "text", "IdentificadorContrato"),
    _f("nombre_plan", "text", "NombrePlan"),
    _f("tipo_ejecucion", "text", "TipoEjecucion"),
    _f("porc_avance_esper", "dec74", "PorcentajeDeAvanceEsperado"),
    _f("fecha_entrega_real", "ts_fraction_typo", "FechaDeEntregaReal"),
    _f("fecha_entrega_esperada", "ts_fraction", "FechaDeEntregaEsperada"),
    _f("cant_recibir", "text", "CantidadPorRecibir"),
    _f("cant_recibida", "text", "CantidadRecibida"),
    _f("fecha_creacion", "ts_fraction", "FechaCreacion"),
    _f("id_nit_entidad", "text", "Nit Entidad"),
)

# School-meal programme processes: the process layout without the buyer department,
# the summary status and the buyer code; the supplier name is kept as text and the
# justification column has a shorter name.
PAE_FIELDS = tuple(
    Field("desc_modalidad_contr", f.rule, f.header, f.key) if f.out == "desc_modalidad_contrato"
    else (Field(f.out, "text", f.header, f.key) if f.out == "nombre_proveedor" else f)
    for f in PROCESSES_FIELDS
    if f.out not in ("nombre_depto_entidad", "tipo_estado_resumen", "id_entidad")
)

SUPPLIERS_FIELDS = (
    _f("nombre_proveedor", "text", "Nombre"),
    _f("id_proveedor", "text", "NIT"),
    _f("tipo_empresa", "text", "Tipo Empresa"),
    _f("tipo_marca_pyme", "text", "EsPyme"),
    _f("desc_ubicacion", "text", "Ubicación"),
    _f("fecha_creacion", "date_mdy", "Fecha Creación"),
    _f("nombre_pais", "text", "Pais"),
    _f("nombre_depto_proveedor", "text", "Departamento"),
    _f("nombre_mcpio_proveedor", "text", "Municipio"),
    _f("id_unspsc_proveedor", "text", "Codigo Categoria Principal"),
    _f("desc_unspsc_proveedor", "text", "Descripcion Categoria Principal"),
    _f("tipo_identificacion_rep_legal", "text", "Tipo Doc Representante Legal"),
    _f("id_representante_legal", "text", "Num Doc Representante legal"),
    _f("nombre_representante_legal", "text", "Nombre Representante Legal"),
    _f("id_registro_provedor", "text", "Codigo"),
)

STORE_ORDERS_FIELDS = (
    _f("fecha_anio_orden_compra", "text", "Año", "a_o"),
    _f("id_orden_compra", "text", "Identificador de la Orden"),
    _f("nombre_rama_entidad", "text", "Rama de la Entidad"),
    _f("nombre_sector_entidad", "text", "Sector de la Entidad"),
    _f("nombre_entidad", "text", "Entidad"),
    _f("nombre_solicitante", "name", "Solicitante"),
    _f("fecha_orden_compra", "ts_mdy_or_iso", "Fecha"),
    _f("nombre_proveedor", "name", "Proveedor"),
    _f("tipo_estado_orden", "text", "Estado"),
    _f("id_solicitud_compra", "text", "Solicitud"),
    _f("desc_items_orden_compra", "text", "Items"),
    _f("monto_total_orden_compra", "money", "Total"),
    _f("tipo_agregacion_orden_compra", "text", "Agregacion"),
    _f("nombre_ciudad_orden", "text", "Ciudad"),
    _f("tipo_entidad_obligada", "text", "Entidad Obigada"),
    _f("tipo_marca_postconflicto", "text", "EsPostconflicto"),
    _f("id_nit_proveedor", "text", "NIT Proveedor"),
    _f("id_actividad_economica", "text", "Actividad Economica Proveedor"),
    _f("id_entidad", "text", "ID Entidad"),
)


def _creation_year(df: DataFrame) -> Column:
    return F.year("fecha_creacion")


# Placeholder written for a missing appointment type (sensitive posts) and a missing
# order status (store orders).
APPOINTMENT_DEFAULT = "NO DEFINIDO"
ORDER_STATUS_DEFAULT = "NoDefinido"

DATASETS = {
    "processes": Dataset("processes", PROCESSES_FIELDS),
    "offers": Dataset("offers", OFFERS_FIELDS, partitions=("tipo_contratacion",)),
    "cancelled_contracts": Dataset("cancelled_contracts", CANCELLED_CONTRACTS_FIELDS),
    "companies": Dataset("companies", COMPANIES_FIELDS, partitions=("tipo_estado_matricula",)),
    "pep": Dataset("pep", PEP_FIELDS),
    "sensitive_posts": Dataset("sensitive_posts", SENSITIVE_POSTS_FIELDS, partitions=("tipo_nombramiento",),
                               defaults=(("tipo_nombramiento", APPOINTMENT_DEFAULT),)),
    "fines": Dataset("fines", FINES_FIELDS),
    "unfinished_works": Dataset("unfinished_works", UNFINISHED_WORKS_FIELDS),
    "fiscal_liability": Dataset("fiscal_liability", FISCAL_LIABILITY_FIELDS, keep_if_null="R"),
    "deliveries": Dataset("deliveries", DELIVERIES_FIELDS, partitions=("tipo_ejecucion",)),
    "pae_processes": Dataset("pae_processes", PAE_FIELDS, partitions=("tipo_estado_apertura", "tipo_fase")),
    "suppliers": Dataset("suppliers", SUPPLIERS_FIELDS, partitions=("fecha_anio_creacion",),
                         derived=(("fecha_anio_creacion", _creation_year, "int", "fecha_creacion"),)),
    "store_orders": Dataset("store_orders", STORE_ORDERS_FIELDS, partitions=("tipo_estado_orden",),
                            defaults=(("tipo_estado_orden", ORDER_STATUS_DEFAULT),)),
}

# Raw export table behind each dataset, as the exports are named.
EXPORT_TABLES = {
    "processes": "procesos",
    "offers": "ofertas",
    "deliveries": "entregas",
    "companies": "camara_comercio",
    "pep": "pep_registro",
    "sensitive_posts": "puestos_sensibles",
    "cancelled_contracts": "contratos_cancelados",
    "fines": "multas",
    "unfinished_works": "obras_inconclusas",
    "fiscal_liability": "responsables_fiscales",
}
# Exports that no indicator reads.
FURTHER_TABLES = {
    "suppliers": "proveedores",
    "pae_processes": "pae_processes",
    "store_orders": "store_orders",
}


def _resolve(df: DataFrame) -> dict:
    return {key_form(col): col for col in df.columns}


def resolved_fields(dataset: Dataset, df: DataFrame) -> list[tuple[Field, str]]:
    """The fields of ``dataset`` whose source column ``df`` carries, with that column."""
    available = _resolve(df)
    out = []
    for f in dataset.fields:
        for label in (f.key, f.header):
            if label is not None and key_form(label) in available:
                out.append((f, available[key_form(label)]))
                break
    return out


def field_expression(f: Field, source: str, df: DataFrame) -> Column:
    col = F.col(f"`{source}`")
    if f.rule == "tax_id":
        return c.scrub_tax_id(col)
    return _apply(f.rule, col, df.schema[source].dataType)


def rule_type(rule: str) -> str:
    return "string" if rule == "tax_id" else RULE_TYPES[rule]


def normalize(df: DataFrame, dataset: str | Dataset, as_of: dt.date, columns=None) -> DataFrame:
    """Type one raw export: one projection of the column map, stamped ``fecha_corte_datos``.

    One output row per input row (repeats kept), except that the fiscal registry keeps
    only rows whose record-count column is NULL. ``columns`` limits the output to those
    typed columns (jobs that read a few columns keep their plans small).
    """
    ds = DATASETS[dataset] if isinstance(dataset, str) else dataset
    fields = resolved_fields(ds, df)
    if columns is not None:
        wanted = set(columns) | {d[3] for d in ds.derived if d[0] in columns}
        fields = [(f, src) for f, src in fields if f.out in wanted]
    if ds.keep_if_null is not None:
        available = _resolve(df)
        src = available.get(key_form(ds.keep_if_null))
        if src is not None:
            df = df.where(F.col(f"`{src}`").isNull())
    defaults = dict(ds.defaults)
    cols = []
    for f, source in fields:
        expr = field_expression(f, source, df)
        if f.out in defaults:
            expr = F.coalesce(expr, F.lit(defaults[f.out]))
        cols.append(expr.cast(rule_type(f.rule)).alias(f.out))
    out = df.select(*cols)
    for derived in ds.derived:
        out_name, fn, dtype, needs = derived
        if needs in out.columns:
            # keep derived columns next to their source, as the export layout has them
            pos = out.columns.index(needs) + 1
            expr = fn(out).cast(dtype).alias(out_name)
            out = out.select(*out.columns[:pos], expr, *out.columns[pos:])
    return out.withColumn(SNAPSHOT_COLUMN, F.lit(as_of).cast("date"))

