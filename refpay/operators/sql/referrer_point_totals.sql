-- Points and referral count per referrer after a first run.
{first_run_rewards}
