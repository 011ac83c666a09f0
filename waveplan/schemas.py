"""Schemas for the raw exports and the tables that the jobs maintain.

Parquet does not enforce constraints, so they are declared on the fields and validated by
`waveplan.operators.constraints`. Required columns are non-nullable, and field metadata may contain a
`width` (maximum length in UTF-16 code units) and a `unique` flag.
"""

from collections.abc import Callable

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
FLAG = BooleanType()
NUMBER = LongType()
TIME = TimestampNTZType()
BYTES = BinaryType()
LIST = ArrayType(TEXT)
WAVE = DecimalType(3, 2)
GIGABYTES = DecimalType(6, 2)
GUID_WIDTH = 36


def columns(
    data_type: DataType,
    names: str,
    width: int | None = None,
    required: bool = False,
    unique: bool = False,
) -> list[StructField]:
    """Build a field for each of the whitespace-separated `names`, all with the same type and constraints."""
    metadata = {
        constraint: value
        for constraint, value in (("width", width), ("unique", unique))
        if value
    }
    return [
        StructField(name, data_type, not required, dict(metadata))
        for name in names.split()
    ]


def table(*field_groups: list[StructField]) -> StructType:
    """Build a schema by concatenating the field groups in order."""
    return StructType([field for group in field_groups for field in group])


def select_fields(schema: StructType, names: list[str]) -> StructType:
    """Return a schema with only the named fields, preserving their constraints."""
    return StructType([schema[name] for name in names])


def _numbered_column_names(prefix: str, count: int) -> str:
    return " ".join(f"{prefix}{number}" for number in range(1, count + 1))


def _flatten_fields(
    export_schema: StructType,
    get_width: Callable[[StructField], int | None],
    keep_types: tuple[DataType, ...] = (),
    without: tuple[str, ...] = (),
) -> list[StructField]:
    """Convert an export's fields to string fields for storage, with widths from `get_width`.

    Fields with a type in `keep_types` are left unchanged, and fields named in `without` are dropped.
    """
    return [
        (
            field
            if field.dataType in keep_types
            else columns(TEXT, field.name, get_width(field))[0]
        )
        for field in export_schema
        if field.name not in without
    ]


# Raw exports

DIRECTORY_USERS = table(
    columns(
        TEXT,
        """object_guid user_principal_name sam_account_name distinguished_name canonical_name cn
        display_name given_name surname employee_id employee_number department company city c co country
        physical_delivery_office_name notes mail mail_nickname target_address alt_recipient
        forwarding_address home_mdb home_mta legacy_exchange_dn ms_exch_archive_name
        ms_exch_home_server_name ms_exch_master_account_sid ms_exch_usage_location ms_exch_user_culture
        ms_exch_generic_forwarding_address""",
    ),
    columns(TEXT, _numbered_column_names("extension_attribute", 15)),
    columns(
        NUMBER,
        """sam_account_type ms_exch_recipient_display_type ms_exch_recipient_type_details
        ms_exch_remote_recipient_type ms_exch_version""",
    ),
    columns(FLAG, "enabled deliver_and_redirect ms_exch_hide_from_address_lists"),
    columns(BYTES, "ms_ds_consistency_guid ms_exch_mailbox_guid ms_exch_archive_guid"),
    columns(
        TIME,
        """when_created when_changed create_time_stamp modify_time_stamp last_logon_date
        account_expiration_date ms_exch_when_mailbox_created""",
    ),
    columns(LIST, "proxy_addresses member_of ms_exch_policies_excluded"),
    columns(LIST, _numbered_column_names("ms_exch_extension_custom_attribute", 5)),
)

_SERVICE_STATUS = table(
    columns(table(columns(TEXT, "service_name")), "service_plan"),
    columns(TEXT, "provisioning_status"),
)
_LICENSE = table(
    columns(TEXT, "account_sku_id"),
    columns(ArrayType(_SERVICE_STATUS), "service_status"),
)

CLOUD_USERS = table(
    columns(
        TEXT,
        """object_id listing user_principal_name sign_in_name immutable_id display_name first_name last_name
        user_type department city country office phone_number usage_location""",
    ),
    columns(FLAG, "is_licensed block_credential"),
    columns(ArrayType(_LICENSE), "licenses"),
    columns(LIST, "proxy_addresses alternate_email_addresses"),
    columns(NUMBER, "ms_exch_recipient_type_details"),
    columns(
        TIME,
        """when_created last_dir_sync_time last_password_change_timestamp sts_refresh_tokens_valid_from
        soft_deletion_timestamp""",
    ),
    columns(LIST, "alternate_mobile_phones"),
    columns(NUMBER, "cloud_exchange_recipient_display_type"),
    columns(
        FLAG,
        """is_blackberry_user license_reconciliation_needed password_never_expires
        password_reset_not_required_during_activate strong_password_required""",
    ),
    columns(
        TEXT,
        """fax mobile_phone ms_rtc_sip_deployment_locator ms_rtc_sip_primary_user_address release_track
        user_landing_page_identifier user_theme_identifier overall_provisioning_status postal_code
        preferred_language state_or_province street_address title validation_status""",
    ),
)

CLOUD_DOMAINS = table(columns(TEXT, "domain_name"), columns(FLAG, "is_initial"))

_MAIL_OBJECT = table(
    columns(
        TEXT,
        """guid organization primary_smtp_address recipient_type recipient_type_details exchange_guid
        archive_guid object_identity mailbox_move_status object_name mail_alias display_name
        distinguished_name sam_account_name organizational_unit organization_id object_category department
        office home_database archive_database server_name server_legacy_dn originating_server
        ps_computer_name exchange_version external_directory_object_id usage_location windows_live_id
        resource_type authentication_type active_sync_mailbox_policy retention_policy sharing_policy
        address_book_policy managed_folder_mailbox_policy mailbox_move_batch_name mailbox_move_flags
        mailbox_move_remote_host_name mailbox_move_source_mdb mailbox_move_target_mdb""",
    ),
    columns(TEXT, _numbered_column_names("custom_attribute", 15)),
    columns(
        LIST,
        "email_addresses address_list_membership object_class policies_excluded policies_included",
    ),
    columns(LIST, _numbered_column_names("extension_custom_attribute", 5)),
    columns(
        TIME,
        "when_created when_created_utc when_changed when_changed_utc when_mailbox_created",
    ),
    columns(
        FLAG,
        """litigation_hold_enabled active_sync_mailbox_policy_is_defaulted email_address_policy_enabled
        is_valid hidden_from_address_lists_enabled ps_show_computer_name sku_assigned""",
    ),
)

RECIPIENTS = table(
    _MAIL_OBJECT.fields,
    columns(
        TEXT,
        """manager first_name last_name title company city postal_code state_or_province country_or_region
        phone notes database_name external_email_address archive_state expansion_server storage_group_name
        owa_mailbox_policy um_mailbox_policy um_recipient_dial_plan_id""",
    ),
    columns(LIST, "managed_by capabilities"),
    columns(
        FLAG,
        "has_active_sync_device_partnership um_enabled is_valid_security_principal",
    ),
)

MAILBOXES = table(
    _MAIL_OBJECT.fields,
    columns(
        TEXT,
        """forwarding_address forwarding_smtp_address user_principal_name windows_email_address
        legacy_exchange_dn immutable_id linked_master_account simple_display_name mail_tip archive_status
        archive_domain disabled_archive_guid disabled_archive_database litigation_hold_owner
        retention_comment retention_url audit_log_age_limit retain_deleted_items_for recipient_limits
        remote_recipient_type exchange_user_account_control exchange_security_descriptor
        external_oof_options role_assignment_policy throttling_policy remote_account_policy
        offline_address_book mailbox_plan send_moderation_notifications recoverable_items_quota
        recoverable_items_warning_quota archive_quota archive_warning_quota max_receive_size max_send_size
        rules_quota""",
    ),
    columns(
        TIME,
        "litigation_hold_date last_exchange_changed_time start_date_for_retention_hold",
    ),
    columns(
        LIST,
        """grant_send_on_behalf_to accept_messages_only_from accept_messages_only_from_dl_members
        accept_messages_only_from_senders_or_members reject_messages_from reject_messages_from_dl_members
        reject_messages_from_senders_or_members bypass_moderation_from_senders_or_members moderated_by
        archive_name audit_admin audit_delegate audit_owner languages mail_tip_translations
        persisted_capabilities protocol_settings resource_custom""",
    ),
    columns(
        FLAG,
        """deliver_to_mailbox_and_forward is_linked is_resource is_shared is_mailbox_enabled has_picture
        has_spoken_name calendar_repair_disabled calendar_version_store_disabled
        retain_deleted_items_until_backup use_database_quota_defaults use_database_retention_defaults
        scl_delete_enabled scl_junk_enabled scl_quarantine_enabled scl_reject_enabled
        antispam_bypass_enabled audit_enabled downgrade_high_priority_messages_enabled
        message_tracking_read_status_enabled moderation_enabled require_sender_authentication_enabled
        retention_hold_enabled single_item_recovery_enabled um_enabled""",
    ),
    columns(
        NUMBER,
        """resource_capacity scl_delete_threshold scl_junk_threshold scl_quarantine_threshold
        scl_reject_threshold max_blocked_senders max_safe_senders""",
    ),
)

MAILBOX_DATABASES = table(columns(TEXT, "database_name"), columns(FLAG, "mounted"))

MAILBOX_STATS = table(
    columns(TEXT, "mailbox_guid object_identity mapi_identity display_name legacy_dn"),
    columns(TEXT, "database_name home_database server_name"),
    columns(NUMBER, "item_count deleted_item_count associated_item_count"),
    columns(TEXT, "total_item_size total_deleted_item_size"),
    columns(FLAG, "is_archive_mailbox is_quarantined is_valid"),
    columns(TEXT, "disconnect_reason"),
    columns(TIME, "disconnect_date last_logon_time last_logoff_time"),
    columns(
        TEXT,
        "last_logged_on_user_account mailbox_table_identifier object_class storage_limit_status",
    ),
)

WAVE_EDITS = table(
    columns(NUMBER, "edit_id"),
    columns(TEXT, "edit_kind object_guid"),
    columns(DecimalType(4, 2), "wave"),
    columns(TIME, "edited_at received_at"),
    columns(TEXT, "planner"),
)

EXTRACT_LINES = table(
    columns(NUMBER, "line_id"),
    columns(TEXT, "feed file_name"),
    columns(IntegerType(), "line_no"),
    columns(TEXT, "line_text"),
)

# Fields of a JSON user record. Exporters use inconsistent types, so values are read as strings.
USER_RECORD = table(
    columns(
        TEXT,
        "object_guid user_principal_name enabled last_logon_date employee_number city",
    ),
    columns(LIST, "proxy_addresses"),
)

# Maintained tables

PERMISSIONS = table(
    columns(NUMBER, "permission_identity", required=True),
    columns(NUMBER, "parent_permission_identity"),
    columns(TEXT, "assignment_type", 50, required=True),
    columns(TEXT, "permission_type", 20, required=True),
    columns(TEXT, "source_exchange_organization", 50, required=True),
    columns(TEXT, "target_distinguished_name", 256, required=True),
    columns(TEXT, "target_object_guid", GUID_WIDTH, required=True),
    columns(TEXT, "target_primary_smtp_address", 256),
    columns(
        TEXT, "target_recipient_type target_recipient_type_details", 100, required=True
    ),
    columns(TEXT, "trustee_distinguished_name", 256),
    columns(TEXT, "trustee_group_object_guid", GUID_WIDTH),
    columns(TEXT, "trustee_identity", 256, required=True),
    columns(TEXT, "trustee_object_guid", GUID_WIDTH),
    columns(TEXT, "trustee_primary_smtp_address", 256),
    columns(TEXT, "trustee_recipient_type trustee_recipient_type_details", 100),
)

WAVE_MEMBERS = table(
    columns(TEXT, "object_guid", GUID_WIDTH, required=True),
    columns(WAVE, "wave", required=True),
)

BATCHES = select_fields(WAVE_MEMBERS, ["wave", "object_guid"])

# Overrides of the default width (256) for string columns in the master users table. None means unlimited.
_MASTER_WIDTHS = {
    name: width
    for width, names in (
        (2, "c"),
        (5, "deliver_and_redirect"),
        (16, "employee_id"),
        (
            GUID_WIDTH,
            "ms_ds_consistency_guid ms_exch_mailbox_guid ms_exch_archive_guid",
        ),
        (64, "city company department given_name surname mail_nickname"),
        (512, "employee_number"),
        (1024, "user_principal_name"),
        (1024, _numbered_column_names("extension_attribute", 15)),
        (2048, "target_address"),
        (None, "notes member_of proxy_addresses ms_exch_generic_forwarding_address"),
        (None, _numbered_column_names("ms_exch_extension_custom_attribute", 5)),
    )
    for name in names.split()
}

MASTER_USERS = table(
    columns(TEXT, "object_guid", GUID_WIDTH, required=True, unique=True),
    columns(NUMBER, "id", required=True, unique=True),
    columns(TEXT, "source_organization", 10, required=True),
    columns(TEXT, "expected_immutable_id", 24),
    columns(FLAG, "enabled"),
    _flatten_fields(
        DIRECTORY_USERS,
        lambda field: _MASTER_WIDTHS.get(field.name, 256),
        keep_types=(TIME,),
        without=("object_guid", "enabled", "sam_account_type"),
    ),
)

STAGED_DIRECTORY_USERS = table(
    _flatten_fields(
        DIRECTORY_USERS,
        lambda field: {"city": 128, "company": 64}.get(field.name),
        keep_types=(TIME,),
        without=("sam_account_type",),
    ),
    columns(TEXT, "source_organization"),
    columns(TEXT, "expected_immutable_id", 24),
)

_CLOUD_WIDTHS = {
    "licenses": 1024,
    "alternate_email_addresses": 1024,
    "alternate_mobile_phones": 1024,
    "proxy_addresses": None,
}

STAGED_CLOUD_USERS = table(
    _flatten_fields(
        CLOUD_USERS,
        lambda field: _CLOUD_WIDTHS.get(field.name, 510),
        without=("listing",),
    ),
    columns(TEXT, "service_status", 1024),
    columns(TEXT, "source_organization", 510),
)

STAGED_RECIPIENTS = table(
    _flatten_fields(RECIPIENTS, lambda field: None, without=("organization",)),
    columns(TEXT, "source_organization", 36),
)

_MAILBOX_WIDTHS = {
    "mail_alias": 64,
    "department": 64,
    "object_name": 255,
    "sam_account_name": 256,
    "legacy_exchange_dn": None,
}

STAGED_MAILBOXES = table(
    _flatten_fields(
        MAILBOXES,
        lambda field: (
            None if field.dataType == LIST else _MAILBOX_WIDTHS.get(field.name, 1024)
        ),
        without=("organization",),
    ),
    columns(TEXT, "source_organization", 36),
)

_SHORT_STATS_COLUMNS = (
    "mailbox_guid",
    "object_identity",
    "mapi_identity",
    "mailbox_table_identifier",
    "disconnect_reason",
)

STAGED_MAILBOX_STATS = table(
    _flatten_fields(
        MAILBOX_STATS,
        lambda field: 36 if field.name in _SHORT_STATS_COLUMNS else 256,
        keep_types=(NUMBER, FLAG, TIME),
    ),
    columns(TEXT, "source_organization", 36),
    columns(NUMBER, "total_item_size_in_bytes total_deleted_item_size_in_bytes"),
    columns(GIGABYTES, "total_item_size_in_gb total_deleted_item_size_in_gb"),
)

# Schemas of the tables that a source directory may contain, keyed by table name.
SOURCE_TABLES = {
    "directory_users": DIRECTORY_USERS,
    "master_users": MASTER_USERS,
    "cloud_users": CLOUD_USERS,
    "cloud_domains": CLOUD_DOMAINS,
    "recipients": RECIPIENTS,
    "mailboxes": MAILBOXES,
    "mailbox_databases": MAILBOX_DATABASES,
    "mailbox_stats": MAILBOX_STATS,
    "mailbox_permissions": PERMISSIONS,
    "wave_members": WAVE_MEMBERS,
    "wave_edits": WAVE_EDITS,
    "extract_lines": EXTRACT_LINES,
}
