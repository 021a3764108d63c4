"""Customer jobs: segmentation, history, cohorts, marketing attribution and referrals."""
