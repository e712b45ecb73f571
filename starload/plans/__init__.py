"""Query plans: the retail star, the daily load and the analyses built on them."""
