SELECT * FROM pricing WHERE priced_disputes > 0 AND offer_pct_of_qpa > 500
