"""Default dictionaries for runs without dictionary tables.

These are the spellings the pipeline has always shipped with, kept as plain text
in their natural order. Pass the resulting DataFrames wherever a job takes a
seed or variant dictionary; a caller's own tables replace them entirely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Seed dictionary, exact and case-sensitive spellings: domain | raw | standard.
DEFAULT_SEED = """
country | cl | Chile
country | Colombi | Colombia
country | Per | Perú
country | Mex | México
operator | CLARO | Claro
operator | Movi | Movistar
operator | tgo | Tigo
operator | W0M | WOM
plan_type | pre_pago | Prepago
plan_type | Pre-pago | Prepago
plan_type | PREPAGO | Prepago
plan_type | Pospago | Pospago
plan_type | Control | Control
plan_type | contrrol | Control
plan_type | control | Control
status | ACTIVE | active
status | Active | active
status | INACTIVE | inactive
status | SUSPENDED | suspended
"""

# Variant dictionary, matched against lower-cased values: domain | standard | variants.
DEFAULT_VARIANTS = """
first_name | Laura | lau, laur, laur3, laur8, laura, laura1, laura2, laura5, laura7
first_name | Ana | an, ana, ana 1, ana1, ana3, ana6, ana7, ana9
first_name | Carmen | carme, carm, carmen, carme5, carmen2, carmen4, carmen6, carmen8, carmen9
first_name | Pedro | pedr, pedro, pedro3, pedro4, pedr4
first_name | Miguel | mig, migue, miguel, miguel2, miguel3, miguel4, miguel5, miguel6, miguel9, mig5
first_name | María | mara, maria, maría, mari, mari 3, mari5, mara5, mara8, mara9
first_name | Sofía | sofi, sofia, sofia1, sofia4, sofia8, sofia9, sofi3, sof
first_name | Juan | jua, juan, jun, jua1, jua2, jua4, jua8, juan4, juan6, juan7, juan8, juan 6
first_name | Carlos | carls, carlos, carlo, carlo1, carlo2, carlo3, carlo7, carlos5, carlos6, carls5, carls9
first_name | Luis | lu, lui, luis, lui3, lui6, lui 6, luis2, luis4, luis5, luis6
last_name | Rodríguez | rodrigue, rodríguez, rodriguez, rodrígue
last_name | Fernández | fernandez, fernández, fernan, fernande, fernán
last_name | López | lopez, lópez, lope, lópe
last_name | García | garcía, garci, garcí, garcia
last_name | González | gonzalez, gonzále, gonzale, gonzález
last_name | Martínez | martinez, martíne, martin, martínez
country | Colombia | colombia, col, colomia, co
country | México | mexico, méxico, mex, mejico, mx, mexco
country | Perú | perú, peru, per, pe, pru
country | Argentina | argentina, argentin, arg, ar
country | Chile | chile, chi, chl, chle
city | Bogotá | bogotá, bogota
city | Medellín | medellín, medellin, medelin
city | Cali | cali, cal
city | Barranquilla | barranquilla
city | Arequipa | arequipa, areqipa
city | Trujillo | trujillo
city | Guadalajara | guadalajara, guadaljara
city | Monterrey | monterrey
city | Buenos Aires | buenos aires
city | Córdoba | cordoba, coroba
city | Lima | lima
city | Rosario | rosario
city | Santiago | santiago, santigo
city | Ciudad de México | ciudad de mexico
city | Valparaíso | valparaíso
city | Concepción | concepcion
operator | claro | claro, clar, cla
operator | movistar | movistar, movstr, movistr, mov
operator | tigo | tigo, tgo, tig
operator | wom | wom, won, w0m, WOM, W0M
plan_type | control | ctrl, control
plan_type | prepago | pre, prepago
plan_type | pospago | post_pago, post-pago, pos, pospago
status | active | active, activo, válido
status | inactive | inactive, inactivo, invalid
status | suspended | suspended, suspendido
brand | Xiaomi | xiaomi, xiami, xaomi
brand | Apple | apple, appl, aple
brand | Samsung | samsung, samsun, samsg
brand | Huawei | huawei, huwai, hauwei
"""


def _lines(text: str) -> list:
    return [[part.strip() for part in line.split("|")] for line in text.strip().splitlines()]


def default_seed_rows() -> list:
    """``(domain, raw, standard)`` rows of the default seed dictionary."""
    return [tuple(parts) for parts in _lines(DEFAULT_SEED)]


def default_variant_rows() -> list:
    """``(domain, variant, standard)`` rows of the default variant dictionary."""
    rows = []
    for domain, standard, variants in _lines(DEFAULT_VARIANTS):
        rows.extend((domain, v.strip(), standard) for v in variants.split(","))
    return rows


def default_mapping_seed(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(default_seed_rows(), "domain string, raw string, standard string")


def default_variant_dictionary(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(default_variant_rows(), "domain string, variant string, standard string")
