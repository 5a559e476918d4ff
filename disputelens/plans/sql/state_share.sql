SELECT state, pct_of_total FROM states WHERE state = 'TX'
