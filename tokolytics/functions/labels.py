"""Fixed labels the jobs write or compare against (the export's own vocabulary)."""

# Status groups derived from the normalised order status.
COMPLETED = "Completed"
CANCELLED = "Cancelled"
IN_PROGRESS = "In-Progress"
# Raw status texts for a completed and a cancelled order.
STATUS_DONE = "Selesai"
STATUS_CANCELLED = "Batal"
# Prefix of the dated return-window statuses and the one status they become.
RETURN_WINDOW_PREFIX = "Pesanan diterima, namun"
RETURN_WINDOW = "Diterima (window retur)"
# Payment method written for a missing method.
UNKNOWN_METHOD = "Tidak Diketahui"
# Visible label of a value no mapping rule knows.
UNMAPPED = "Belum Terpetakan"
# Cancellation texts: the "not cancelled" text, its actor label, and actor prefixes.
NOT_CANCELLED_TEXT = "Tidak dibatalkan"
NOT_CANCELLED = "Tidak Dibatalkan"
ACTOR_PREFIXES = [
    ("Dibatalkan oleh Pembeli", "Pembeli"),
    ("Dibatalkan secara otomatis oleh sistem", "Sistem"),
    ("Dibatalkan oleh Penjual", "Penjual"),
]
REASON_MARKER = "Alasan: "
# Reason groups several analyses single out.
UNPAID = "Pesanan belum dibayar"
FAILED_DELIVERY = "Pengiriman gagal"
SELLER_LATE = "Penjual terlambat kirim"
# Payment groups.
COD = "Cash on Delivery"
PAYMENT_GROUP_COLUMNS = [
    ("pct_cod", "Cash on Delivery"),
    ("pct_digital", "Ekosistem Shopee (Digital)"),
    ("pct_online_bank", "Online / Kartu / Bank"),
    ("pct_retail", "Gerai Retail"),
    ("pct_unknown", "Tidak Diketahui"),
    ("pct_other", "Lainnya"),
]
# Island region of Java.
JAVA = "Jawa"
OUTSIDE_JAVA = "Luar Jawa"
# Shipping parse defaults.
NO_COURIER = "Tidak disebutkan (generik)"
NO_TIER = "Lainnya/Tidak Terklasifikasi"
