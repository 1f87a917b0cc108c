"""Declared payload fields of every raw feed.

Each feed lists, per typed output column, the payload keys that may carry it,
in the order in which they are tried.  Nested keys are written ``a.b.c``.
These key lists are what the data sources may send; the parsing rules
that apply to each kind are in :mod:`fundmart.functions.payload`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column

from fundmart.functions import normalize as N
from fundmart.functions import payload as P

TEXT = "text"
NUMBER = "number"
DATE = "date"
TIMESTAMP = "timestamp"
FLAG = "flag"
CNPJ = "cnpj"
TICKER = "ticker"


@dataclass(frozen=True)
class Field:
    name: str
    kind: str
    keys: tuple[str, ...]

    def column(self, doc: str | P.ReadKeys) -> Column:
        """The typed value of this field, from the parsed-payload column named ``doc`` or the keys read out of it."""
        if self.kind == TEXT:
            return P.first_text(doc, self.keys)
        if self.kind == CNPJ:
            return N.cnpj_digits(P.first_text(doc, self.keys))
        if self.kind == TICKER:
            return N.ticker_upper(P.first_text(doc, self.keys))
        if self.kind == NUMBER:
            return P.first_present_number(doc, self.keys)
        if self.kind == DATE:
            return P.first_date(doc, self.keys)
        if self.kind == TIMESTAMP:
            return P.first_timestamp(doc, self.keys)
        if self.kind == FLAG:
            return P.flag_default_true(doc, self.keys)
        raise ValueError(f"unknown field kind {self.kind!r}")


# Payload keys per field, in the order they are tried.
CNPJ_KEYS = ("cnpj", "fund_cnpj")
TICKER_KEYS = ("ticker", "codigo_negociacao", "symbol")
CREATED_KEYS = ("created_at", "createdAt")
UPDATED_KEYS = ("updated_at", "updatedAt")
REFERENCE_DATE_KEYS = ("competencia", "reference_date", "data_referencia")
REPORT_ID_KEYS = ("id", "report_id")

AUDIT = (
    Field("created_at", TIMESTAMP, CREATED_KEYS),
    Field("updated_at", TIMESTAMP, UPDATED_KEYS),
)

FUND_FIELDS = (
    Field("fund_id", TEXT, ("id", "fund_id", "id_fnet")),
    Field("cnpj", CNPJ, CNPJ_KEYS),
    Field("ticker", TICKER, TICKER_KEYS),
    Field("fund_name", TEXT, ("name", "nome", "fund_name", "trading_name")),
    Field("fund_type", TEXT, ("fund_type", "tipo_fundo", "type")),
    Field("administrator", TEXT, ("administrator", "administrador")),
    Field("manager", TEXT, ("manager", "gestor", "manager_name")),
    Field("segment", TEXT, ("segment", "segmento", "classification")),
    Field("is_active", FLAG, ("is_active",)),
    *AUDIT,
)

QUOTE_FIELDS = (
    Field("ticker", TICKER, TICKER_KEYS),
    Field("date", DATE, ("date", "quote_date", "data_pregao", "data_referencia")),
    Field("open_price", NUMBER, ("open", "open_price", "preco_abertura")),
    Field("high_price", NUMBER, ("high", "high_price", "preco_maximo")),
    Field("low_price", NUMBER, ("low", "low_price", "preco_minimo")),
    Field("close_price", NUMBER, ("close", "close_price", "adj_close", "preco_fechamento")),
    Field("financial_volume", NUMBER, ("volume", "financial_volume", "volume_financeiro")),
    Field("trade_count", NUMBER, ("trades", "trade_count", "negocios")),
    *AUDIT,
)

DISTRIBUTION_FIELDS = (
    Field("distribution_id", TEXT, ("id", "distribution_id")),
    Field("doc_id", TEXT, ("doc_id", "document_id")),
    Field("cnpj", CNPJ, CNPJ_KEYS),
    Field("ticker", TICKER, TICKER_KEYS),
    Field("trading_code", TICKER, ("cod_negociacao", "codigo_negociacao", "ticker", "symbol")),
    Field("base_date", DATE, ("data_base", "base_date", "data_com")),
    Field("payment_date", DATE, ("data_pagamento", "payment_date")),
    Field("amount", NUMBER, ("valor", "value", "amount", "valor_provento")),
    Field("distribution_type", TEXT, ("tipo", "distribution_type", "event_type")),
    Field("document_status", TEXT, ("situacao_documento", "document_status")),
    Field("is_active", FLAG, ("is_active",)),
    *AUDIT,
)

SPLIT_FIELDS = (
    Field("split_id", TEXT, ("id", "split_id")),
    Field("cnpj", CNPJ, CNPJ_KEYS),
    Field("split_date", DATE, ("last_date_prior", "split_date", "data_base", "data_referencia")),
    *AUDIT,
)
# A split's factor is read from the first of these keys that parses as a number...
SPLIT_FACTOR_KEYS = ("split_factor", "factor")
# ...or else derived as new over old quantity.
SPLIT_NEW_QUANTITY_KEY = "new_quantity"
SPLIT_OLD_QUANTITY_KEY = "old_quantity"

TICKER_HISTORY_FIELDS = (
    Field("ticker_history_id", TEXT, ("id", "ticker_history_id")),
    Field("cnpj", CNPJ, CNPJ_KEYS),
    Field("ticker", TICKER, TICKER_KEYS),
    Field("valid_from", DATE, ("valid_from", "start_date", "data_inicio")),
    Field("valid_to", DATE, ("valid_to", "end_date", "data_fim")),
    *AUDIT,
)

MONTHLY_FIELDS = (
    Field("report_id", TEXT, REPORT_ID_KEYS),
    Field("cnpj", CNPJ, CNPJ_KEYS),
    Field("ticker", TICKER, TICKER_KEYS),
    Field("reference_date", DATE, REFERENCE_DATE_KEYS),
    Field(
        "net_worth",
        NUMBER,
        (
            "patrimonio_liquido",
            "net_worth",
            "pl",
            "data.informe_mensal.resumo.patrimonio_liquido",
            "data.lista_inform.vl_patrimonio_liquido",
        ),
    ),
    Field(
        "shareholder_count",
        NUMBER,
        (
            "numero_cotistas",
            "shareholder_count",
            "cotistas",
            "data.informe_mensal.cotistas._total",
            "data.lista_tp_cotst.qtd_tot_cotst",
        ),
    ),
    Field(
        "share_count",
        NUMBER,
        (
            "numero_cotas",
            "share_count",
            "cotas_emitidas",
            "quantidade_cotas",
            "data.informe_mensal.resumo.num_cotas_emitidas",
            "data.lista_inform.nr_cot_emitidas",
        ),
    ),
    Field("reported_book_value", NUMBER, ("valor_patrimonial_por_cota", "book_value_per_share", "vp_cota")),
    *AUDIT,
)

QUARTERLY_FIELDS = (
    Field("report_id", TEXT, REPORT_ID_KEYS),
    Field("cnpj", CNPJ, CNPJ_KEYS),
    Field("ticker", TICKER, TICKER_KEYS),
    Field("reference_date", DATE, REFERENCE_DATE_KEYS),
    Field("reported_ffo", NUMBER, ("ffo", "funds_from_operations", "resultado_recorrente")),
    Field("reported_net_income", NUMBER, ("resultado", "net_income", "lucro_liquido")),
    Field("net_worth", NUMBER, ("patrimonio_liquido", "net_worth", "pl")),
    *AUDIT,
)

# Quarterly statements: the quarter's net result, and the eight non-recurring
# items subtracted from it to derive FFO, each read from ``<path>.financeiro``.
STATEMENT_ROOT = "data.demonstracoes_contabil_financ"
QUARTER_RESULT_ITEM = "resultado_trimestral_liquido"
NON_RECURRING_ITEMS = (
    "ativos_imobiliarios.propriedades_invest.receitas_venda",
    "ativos_imobiliarios.propriedades_invest.custo_propriedades_vendidas",
    "ativos_imobiliarios.tvm.ajuste_valor",
    "ativos_imobiliarios.tvm.resultado_venda",
    "ativos_imobiliarios.estoques.receitas_venda",
    "ativos_imobiliarios.estoques.custo_imov_estoque",
    "recursos_liquidez.ajuste_valor_aplicacoes",
    "recursos_liquidez.resultado_venda_aplicacoes",
)
STATEMENT_VALUE_KEY = "financeiro"

# Report feeds carry a document status and an extraction error message.
REPORT_STATUS_KEY = "situacao_documento"
EXTRACTION_ERROR_KEY = "extraction_error"


def statement_item_key(item: str) -> str:
    return f"{STATEMENT_ROOT}.{item}.{STATEMENT_VALUE_KEY}"
