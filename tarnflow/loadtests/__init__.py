"""Load-test reports, built from one sample per send and per receipt."""
