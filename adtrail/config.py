"""Campaign audit settings.

Every business constant the audit uses lives here, so a different campaign (another
country, cutoff or time-zone window) is a new ``AuditConfig`` rather than a code change.
Output column names and label values are the audit's published output format and stay as they are.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace


# Portuguese month names, January to December, as shown in the calendar dimension.
MONTH_NAMES = (
    "Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho",
    "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro",
)

# Short Portuguese weekday names, Monday (ISO day 1) to Sunday (ISO day 7).
WEEKDAY_NAMES = ("Segunda", "Terça", "Quarta", "Quinta", "Sexta", "Sábado", "Domingo")

# Conversion categories: (order passed the rules, order found in the CRM) -> label.
CATEGORY_VALID_INVOICED = "Válida e faturada"
CATEGORY_VALID_NOT_INVOICED = "Válida e não faturada"
CATEGORY_INVALID_INVOICED = "Inválida e faturada"
CATEGORY_INVALID_NOT_INVOICED = "Inválida e não faturada"

# Rejection reason labels, in the order they are listed in the install report.
REASON_NOT_PRIMARY = "Atribuição não primária"
REASON_ATTRIBUTION_DATE = "Data de atribuição anterior a 08/05/2025"
REASON_TIME_ZONE = "Fuso horário fora da janela"
REASON_ORDER_PREFIX = "Pedido fora do padrão ABR"
REASON_COUNTRY = "País divergente"
REASON_CURRENCY = "Moeda divergente"
REASON_ARTICLE = "Artigo inválido"

# Headline KPI labels, in report order.
KPI_INSTALLS = "Instalações"
KPI_ORDERS = "Pedidos"
KPI_VALID = "Pedidos válidos"
KPI_INVOICED = "Pedidos faturados (no CRM)"
KPI_VALID_INVOICED = "Pedidos válidos e faturados"
KPI_VALIDATION_RATE = "Taxa de validação (%)"
KPI_INVOICED_OF_VALID = "Taxa de faturamento das válidas (%)"
KPI_FINAL_CONVERSION = "Conversão final (%)"
KPI_REVENUE = "Receita faturada válida (R$)"
KPI_TICKET = "Ticket médio (R$)"
KPI_INSTALLS_WITH_ORDER = "Instalações que geraram pedido (%)"
KPI_INSTALLS_WITH_VALID_ORDER = "Instalações com pedido válido e faturado (%)"


@dataclass(frozen=True)
class AuditConfig:
    """Rule constants of one campaign audit.

    ``attribution_cutoff``: touches strictly before it fail the attribution-date rule.
    ``tz_window_min``/``tz_window_max``: inclusive bounds, in minutes, of event time minus
    the device's local time. ``blocked_token`` is matched case-insensitively anywhere in
    the raw payload. ``calendar_start``/``calendar_end`` bound the date dimension; dates
    outside it get no date key.
    """

    country: str = "BR"
    currency: str = "BRL"
    order_prefix: str = "ABR"
    attribution_cutoff: dt.datetime = dt.datetime(2025, 5, 8, 0, 0, 0)
    tz_window_min: float = 179.0
    tz_window_max: float = 421.0
    blocked_token: str = "purchasecle"
    approved_status: str = "Approved"
    calendar_start: dt.date = dt.date(2026, 1, 1)
    calendar_end: dt.date = dt.date(2026, 12, 31)
    name: str = field(default="default", compare=False)

    def with_changes(self, **changes) -> "AuditConfig":
        return replace(self, **changes)


DEFAULT_CONFIG = AuditConfig()
