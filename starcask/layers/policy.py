"""Configurable business rules."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Policy:
    """Overrides for the standard business rules. The audits measure the impact of each.

    Attributes:
        drop_incomplete_lines: Exclude lines with no product or quantity from the sales fact.
        total_per_system: Treat an invoice number used by both billing systems as two invoices.
        key_undated_sales: Link an undated sale to the product version used to price it.
        keep_unknown_ages: Store an unknown age or tenure as null instead of 0.
        keep_unknown_births: Store an unparseable birth date as null instead of 1900-01-01, which
            puts the customer in the oldest age band.
        restore_zipcode_zeros: Restore missing leading zeros in customer zip codes.
        fold_region_spellings: Ignore case and leading spaces in sales regions, including when
            merging legacy rows.
    """

    drop_incomplete_lines: bool = False
    total_per_system: bool = False
    key_undated_sales: bool = False
    keep_unknown_ages: bool = False
    keep_unknown_births: bool = False
    restore_zipcode_zeros: bool = False
    fold_region_spellings: bool = False

    @property
    def invoice_keys(self) -> list[str]:
        """The key columns that identify an invoice."""
        return (
            ["billing_id", "source_system"] if self.total_per_system else ["billing_id"]
        )


STANDARD_POLICY = Policy()
# Overrides the standard rules that clearly misrepresent the source data.
CORRECTED_POLICY = Policy(
    total_per_system=True,
    keep_unknown_ages=True,
    keep_unknown_births=True,
    restore_zipcode_zeros=True,
)
